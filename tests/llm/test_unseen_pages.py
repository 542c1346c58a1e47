"""Tests for main content extraction on page layouts not seen in training. All pages are synthetic.

Article blocks are labelled with a marker, which is stripped before the page is passed to the model.
"""

from tests.llm.builders import random_words
from tickerloom.llm.html_blocks import Page
from tickerloom.llm.html_extraction import fit_extractor, main_text
from tickerloom.llm.page_labels import bootstrap_labels
from tickerloom.llm.queries import read_corpus_table

MARK = "§"

# Placeholders {0} to {9} are filled with long sentences, and {10} to {19} with short phrases.
DEVELOPMENT_LAYOUTS = [
    """<div id=page class="hfeed site"><a class=skip-link href=#c>{10}</a><header id=masthead><p class=site-title>
    <a href=/>{11}</a></p></header><div id=primary><article class="post-7 category-social"><header class=entry-header>
    <h1 class=entry-title>§{12}</h1></header><div class=entry-content><p>§{0}<h2>§{13}</h2><p>§{1}<ul><li>§{14}
    <li>§{15}</ul><p>§{2}<div class=sharedaddy><h3>{16}</h3><a href=/t>{17}</a></div></div></article><div id=comments>
    <h2>{18}</h2><ol class=comment-list><li><article><footer>{19}</footer><p>{3}</article><li><article><footer>{10} x
    </footer><p>{4}</article></ol></div></div><div id=secondary class=widget-area><p>{5}</div></div>""",
    """<div id=kopf><div class=logo>{10}</div><ul class=hauptmenue><li><a href=/a>{11}</a><li><a href=/b>{12}</a></ul>
    </div><div id=inhalt><div class=artikel><h1>§{13}</h1><p class=vorspann>§{0}<p>§{1}<div class=werbung><span>{14}
    </span></div><p>§{2}<p>§{3}</div><div class=leserbriefe><h2>{15}</h2><div class=beitrag><h4>{16}</h4><p>{4}</div>
    <div class=beitrag><h4>{17}</h4><p>{5}</div></div></div><div id=fuss>{18} | <a href=/i>{19}</a></div>""",
    """<div id=__app><div class="css-1x2"><div class="css-9q"><a href=/>{10}</a> <a href=/s>{11}</a></div>
    <div class="css-k3"><div class="css-h"><h1>§{12}</h1></div><div class="css-b"><div class="css-p"><p>§{0}</div>
    <div class="css-p"><p>§{1}</div><div class="css-p"><p>§{2}</div></div></div><div class="css-zz"><h2>{13}</h2>
    <div><a href=/1>{14}</a></div><div><a href=/2>{15}</a></div></div><div class="css-f">© {16}</div></div></div>""",
    """<center><table><tr><td colspan=2><font size=5>{10}</font><tr><td width=120><a href=/a>{11}</a><br><br>
    <a href=/b>{12}</a><td><h2>§{13}</h2>§{0}<br><br>§{1}<br><br>§{2}<tr><td colspan=2><small>© {14}</small></table>""",
    """<nav class=toc><ul><li><a href=#a>{10}</a><li><a href=#b>{11}</a></ul></nav><div role=main class=document>
    <section id=install><h1>§{12}</h1><p>§{0}<section id=linux><h2>§{13}</h2><p>§{1}<div class=highlight><pre>§{14}
    </pre></div></section><section id=other><h2>§{15}</h2><p>§{2}<p>§{3}</section></section></div>
    <footer>{16}</footer>""",
    """<div class="fixed bottom-0"><p>{0}</p><button>{10}</button></div><header class="flex"><a href=/>{11}</a></header>
    <main class="mx-auto overflow-hidden"><article class="prose lg:hidden-print"><h1 class="text-3xl">§{12}</h1>
    <p class="mt-4">§{1}<blockquote><p>§{2}</blockquote><p class="mt-4">§{3}<figure><img src=a><figcaption>§{13}
    </figcaption></figure><p class="mt-4">§{4}</article><section class="mt-8"><h2>{14}</h2><p>{5}</p><form><input>
    <button>{15}</button></form></section></main>""",
    """<div class=cabecera><h1><a href=/>{10}</a></h1></div><div class=columna-izq><h3>{11}</h3><p>{0}</div>
    <div class=noticia><h2>§{12}</h2><p>§{1}<p>§{2}<p>§{3}<p>§{4}</div><div class=anuncio>{5}</div>
    <div class=opiniones><div><b>{13}</b><p>{6}</div><div><b>{14}</b><p>{7}</div></div><div class=pie>{15}</div>""",
    """<div id=content><h1 id=firstHeading>§{10}</h1><div id=bodyContent><div class=parser-output><p>§{0}<div id=toc>
    <h2>{11}</h2><ul><li><a href=#1>{12}</a><li><a href=#2>{13}</a></ul></div><h2>§{14}</h2><p>§{1} <a href=/w>{15}</a>.
    <table><tr><th>§{16}<td>§{17}</table><p>§{2}</div><div id=catlinks><a href=/c>{18}</a></div></div></div>
    <div id=navigation><a href=/m>{19}</a></div>""",
    """<article><h1>§{10}</h1><p>§{0}</article><aside><h2>{11}</h2><p>{1}<p>{2}<p>{3}</aside><footer><p>{4}</footer>""",
    """<main><div class=fil-ariane><a href=/>{10}</a> &gt; <a href=/r>{11}</a></div><article><h1>§{12}</h1>
    <section><p>§{0}<p>§{1}</section><aside class=a-lire><a href=/x>{13}</a></aside><section><h2>§{14}</h2><p>§{2}
    <ol><li>§{3}<li>§{4}</ol></section><div class=reactions><h3>{15}</h3><ul><li><p>{16}<p>{5}<li><p>{17}<p>{6}</ul>
    </div></article></main>""",
]

# Unlike the development layouts, these were also excluded from feature selection.
HELD_OUT_LAYOUTS = [
    """<div class=top-strip><span>{10}</span><a href=/l>{11}</a></div><div class=container><div class=row>
    <div class=col-md-8><h1 class=mb-3>§{12}</h1><p class=lead>§{0}<hr><p>§{1}<p>§{2}<blockquote class=blockquote>
    <p class=mb-0>§{3}</blockquote><hr><div class="card my-4"><h5 class=card-header>{13}</h5><div class=card-body>
    <form><textarea></textarea><button>{14}</button></form></div></div><div class="media mb-4"><div class=media-body>
    <h5>{15}</h5>{4}</div></div></div><div class=col-md-4><div class=card><h5>{16}</h5><div>{5}</div></div></div>
    </div></div><footer class=bg-dark><p>{17}</footer>""",
    """<div class=outer><div class=navbar-wrap><a href=/>{10}</a></div><div class=date-outer><div class=post-outer>
    <h3 class=post-title>§{11}</h3><div class=post-body>§{0}<br><br>§{1}<br><br>§{2}</div><div class=post-footer>
    <span>{12}</span> <a href=/p>{13}</a></div></div><div class=comments><h4>{14}</h4><dl><dt>{15}<dd>{3}<dt>{16}
    <dd>{4}</dl></div></div><div class=column-right><h2>{17}</h2><ul><li><a href=/y>{18}</a></ul></div></div>""",
    """<header><nav><a href=/>{10}</a></nav></header><main id=conteudo><div class=materia-cabecalho><h1>§{11}</h1>
    <h2>§{0}</h2></div><div class=materia-conteudo><div class=bloco-texto><p>§{1}</div><div class=bloco-pub>
    <span>{12}</span></div><div class=bloco-texto><p>§{2}</div><div class=bloco-texto><p>§{3}</div></div>
    <div class=veja-tambem><h3>{13}</h3><div><a href=/1>{4}</a></div><div><a href=/2>{5}</a></div></div></main>
    <div class=rodape>© {14}</div>""",
    """<div role=dialog><h2>{10}</h2><p>{0}<p>{1}<button>{11}</button></div><div role=banner><a href=/>{12}</a></div>
    <div role=main><div itemscope><h1 itemprop=name>§{13}</h1><p>§{2}<h2>§{14}</h2><ul><li>§{15}<li>§{16}<li>§{17}</ul>
    <h2>§{18}</h2><ol><li>§{3}<li>§{4}<li>§{5}</ol></div></div><div role=contentinfo>{19}</div>""",
    """<h1>§{10}</h1><p>§{0}<h2>§{11}</h2><p>§{1}<pre>§{12}</pre><dl><dt>§{13}<dd>§{2}</dl><p>§{3}<hr>
    <address><a href=mailto:x>{14}</a></address>""",
    """<div id=wrap><div id=testata>{10}</div><div id=corpo><article class="articolo senza-pubblicita"><header>
    <h2>§{11}</h2></header><div class=testo><p>§{0}<p>§{1}<p>§{2}</div><div id=commenti><div class=c><p>{3}</div>
    <div class=c><p>{4}</div><div class=c><p>{5}</div><div class=c><p>{6}</div></div></article></div>
    <div id=piede><p>{12}</div></div>""",
    """<div class=l-page><div class=c-ticker><p>{0}</div><main class=l-main><article class=c-story>
    <h1 class=c-story__title>§{10}</h1><div class=c-story__body><p>§{1}<p>§{2}<div class=c-newsletter><h3>{11}</h3>
    <p>{3}<a href=/n>{12}</a></div><h2>§{13}</h2><p>§{4}</div></article><section class=c-more><article class=c-card>
    <h3><a href=/a>{14}</a></h3><p>{5}</article><article class=c-card><h3><a href=/b>{15}</a></h3><p>{6}</article>
    </section></main></div>""",
    """<div><div><div><a href=/>{10}</a></div><div><a href=/a>{11}</a></div></div><div><div><div><h1>§{12}</h1></div>
    <div><div>§{0}</div><div>§{1}</div><div>§{2}</div><div>§{3}</div></div></div><div><div>{13}</div>
    <div><a href=/x>{14}</a></div></div></div><div><div>{15}</div><div>© {16}</div></div></div>""",
    """<form id=aspnetForm><div id=ctl00_Top><a href=/>{10}</a></div><table class=layout><tr><td class=left><ul><li>
    <a href=/1>{11}</a><li><a href=/2>{12}</a></ul><td class=center><h1>§{13}</h1><div id=ctl00_Html><p>§{0}<p>§{1}
    <ul><li>§{2}<li>§{3}</ul></div><td class=right><h4>{14}</h4><p>{4}</table><div id=ctl00_Bottom>{15}</div></form>""",
    """<header class=shapka><h1>{10}</h1><p>{11}</header><section class=statya><h2>§{12}</h2><p>§{0}<p>§{1}
    <div class=reklama><a href=/r>{13}</a></div><p>§{2}</section><section class=otzyvy><h2>{14}</h2><article>
    <h5>{15}</h5><p>{3}</article><article><h5>{16}</h5><p>{4}<p>{5}</article></section><footer>{17}</footer>""",
]


def block_counts(model, layouts):
    """Yield the true positive, extracted and expected block counts for each page layout."""
    sentences = [
        " ".join(random_words(seed, 14 + 3 * (seed % 4))) + "." for seed in range(10)
    ]
    phrases = [" ".join(random_words(seed, 2 + seed % 3)) for seed in range(10, 20)]
    for template in layouts:
        marked_html = template.format(*sentences, *phrases)
        expected = {
            block.text.replace(MARK, "")
            for block in Page(marked_html).blocks
            if MARK in block.text
        }
        extracted = set(main_text(marked_html.replace(MARK, ""), model).splitlines())
        yield len(extracted & expected), len(extracted), len(expected)


def test_block_precision_and_recall_on_unseen_layouts(spark, data_dir):
    model = fit_extractor(
        bootstrap_labels(read_corpus_table(spark, data_dir, "pages"), pick_by="page_id")
    )
    for layouts in (DEVELOPMENT_LAYOUTS, HELD_OUT_LAYOUTS):
        n_true_positives, n_extracted, n_expected = map(
            sum, zip(*block_counts(model, layouts))
        )
        assert (
            n_true_positives >= 0.9 * n_extracted
            and n_true_positives >= 0.9 * n_expected
        )
