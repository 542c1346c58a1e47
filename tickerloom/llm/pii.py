"""Finding and masking personal data. It runs on built-in functions only, and shuffles nothing.

A regular expression proposes spans, a validator confirms them, and the words around a span raise
or lower its score. The patterns are possessive and start only at the beginning of a run, so they
take linear time and constant stack on texts of any length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    forall,
    format_string,
    greatest,
    instr,
    isnotnull,
    least,
    left,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from tickerloom.functions.logic import once
from tickerloom.llm.frames import array_prefix_scan, null_to_empty
from tickerloom.operators.columns import require_columns

_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
_MARK, _STAND_IN = "\x00", "\x01"
_CONTEXT_CHARS = 40
_CUE_BONUS, _DOUBT_PENALTY = 0.3, 0.2


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    The leftmost, non-overlapping matches of ``pattern`` that ``confirms`` accepts get ``score``,
    more with one of the ``cues`` nearby and less with one of the ``doubts``. Every match holds the
    simpler pattern ``needs``, which lets most texts be skipped.
    """

    kind: str
    pattern: str
    score: float
    confirms: Callable[[Column], Column] = isnotnull
    cues: Sequence[str] = ()
    doubts: Sequence[str] = ()
    needs: str = "[0-9]"


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _reduce_characters(
    text: Column, step: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply ``step(total, value, place)`` to a short text's characters, with 0 to 9 and A to Z worth 0 to 35."""

    def advance(total: Column, place: Column) -> Column:
        value = (
            instr(
                lit(string.digits + string.ascii_uppercase), substring(text, place, 1)
            )
            - 1
        )
        return step(total, value, place)

    return aggregate(sequence(lit(1), F.length(text)), lit(0), advance)


def is_card_number(match: Column) -> Column:
    """Whether there are 14 to 19 digits that pass the Luhn check."""

    def passes(digits: Column) -> Column:
        def add(total: Column, digit: Column, place: Column) -> Column:
            return total + when(place % 2 == 1, digit).when(
                digit < 5, 2 * digit
            ).otherwise(2 * digit - 9)

        return F.length(digits).between(14, 19) & (
            _reduce_characters(reverse(digits), add) % 10 == 0
        )

    return once(_extract_digits(match), passes)


def is_iban(match: Column) -> Column:
    """Whether an account number, with its first four characters moved to the end, is 1 modulo 97."""

    def append(remainder: Column, value: Column, _: Column) -> Column:
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    def passes(iban: Column) -> Column:
        rotated = concat(substring(iban, 5, 30), left(iban, lit(4)))
        return F.length(iban).between(15, 34) & (
            _reduce_characters(rotated, append) == 1
        )

    return once(replace(match, lit(" ")), passes)


def is_cpf(match: Column) -> Column:
    """Whether both modulo-11 check digits of a Brazilian taxpayer number are right."""

    def checks(digits: Column, length: int) -> Column:
        leading = left(digits, lit(length))
        weighted = _reduce_characters(
            leading, lambda total, digit, place: total + digit * (length + 2 - place)
        )
        return (weighted * 10 % 11 % 10).cast("string") == substring(
            digits, length + 1, 1
        )

    return once(
        _extract_digits(match),
        lambda digits: checks(digits, 9)
        & checks(digits, 10)
        & ~digits.rlike(r"^(.)\1*$"),
    )


def is_ip_address(match: Column) -> Column:
    """Whether no part exceeds 255."""
    return forall(
        split(match, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(match: Column) -> Column:
    """Whether there are 10 to 15 digits."""
    return F.length(_extract_digits(match)).between(10, 15)


def looks_random(match: Column) -> Column:
    """Whether a string has the variety of a generated key: many distinct characters, and digits among the letters."""
    sample = left(match, lit(256))
    alternations = regexp_count(sample, lit("[A-Za-z][0-9]|[0-9][A-Za-z]"))
    return (size(array_distinct(split(sample, ""))) >= 8) & (alternations >= 2)


# The length of an IBAN in each country of the ISO 13616 registry.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_ENDINGS = "|".join(
    f"(?<=(?:{countries.replace(' ', '|')})..)(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)

_SECRET_CUES = (
    "apikey",
    "authorization",
    "bearer",
    "credential",
    "key",
    "passwd",
    "password",
    "secret",
    "token",
)
_PHONE_CUES = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "telefone",
    "teléfono",
    "téléphone",
)
_SERIAL_NUMBER_CUES = ("invoice", "isbn", "order", "part", "serial", "tracking")

# These reach the default threshold whatever their context.
CONTEXT_FREE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        cues=("contact", "email", "mail"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
        score=0.7,
        confirms=is_ip_address,
        cues=("address", "client", "host", "ip"),
        doubts=("release", "section", "version"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.7,
        confirms=is_card_number,
        cues=("amex", "card", "credit", "debit", "mastercard", "visa"),
        doubts=_SERIAL_NUMBER_CUES,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        confirms=is_phone_number,
        cues=_PHONE_CUES,
    ),
)

# Whether these are reported can depend on the words around them.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{_IBAN_ENDINGS})\b",
        score=0.6,
        confirms=is_iban,
        cues=("account", "bank", "iban", "transfer"),
        doubts=_SERIAL_NUMBER_CUES,
    ),
    Recognizer(
        "cpf",
        r"[0-9](?<![\w.].)[0-9]{2}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\b",
        score=0.6,
        confirms=is_cpf,
        cues=("cpf", "taxpayer"),
        doubts=_SERIAL_NUMBER_CUES,
    ),
    Recognizer(
        "ssn",
        r"[0-8](?<![\w-].)[0-9]{2}(?<!000|666)-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        score=0.3,
        cues=("social security", "ssn"),
        doubts=_SERIAL_NUMBER_CUES,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9] .)[0-9]{1,3}\)?[ .-][0-9]{3,5}[ .-][0-9]{4}(?![ .-]?[0-9])",
        score=0.3,
        confirms=is_phone_number,
        cues=_PHONE_CUES,
        doubts=_SERIAL_NUMBER_CUES,
    ),
    Recognizer(
        "access_key",
        # The published prefixes of AWS, GitHub, Google, Slack and Stripe keys.
        r"\b(?:A[KS]IA[A-Z2-7]{16}\b|(?:gh[opsu]_|AIza|xox[abps]-|[rs]k_live_)[\w-]{20,}+)",
        score=0.7,
        cues=_SECRET_CUES,
        needs="[_-]|A[KS]?I[Az]",
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{16,}+={0,2}",
        score=0.3,
        confirms=looks_random,
        cues=_SECRET_CUES,
        doubts=("checksum", "commit", "digest", "public"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = CONTEXT_FREE_RECOGNIZERS
    + CONTEXTUAL_RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``pii_spans``: the ``kind``, ``start``, ``end`` and ``score`` of each finding in the whole ``text``.

    Offsets count code points from 0, with the end excluded. Spans are sorted by start, then in the
    order of the recognizers, and those of different kinds may overlap. A match that fails its
    validator is dropped and not tried in parts. A null or empty text has no spans. Each row is
    treated on its own, and an empty table gives an empty result. No id is needed. An input column
    named ``pii_spans`` is replaced, and all others pass through.
    """
    require_columns(docs, "text")

    def all_spans(text: Column) -> Column:
        return concat(
            *[
                _spans(text, recognizer, rank)
                for rank, recognizer in enumerate(recognizers)
            ]
        )

    text = null_to_empty("text")
    worth_a_look = text.rlike(
        "|".join(dict.fromkeys(recognizer.needs for recognizer in recognizers))
    )
    spans = when(
        worth_a_look, once(replace(text, lit(_MARK), lit(_STAND_IN)), all_spans)
    )
    likely = F.filter(
        sort_array(spans.otherwise(array().cast(_SPANS_TYPE))),
        lambda span: span["score"] >= min_score,
    )
    fields = ("kind", "start", "end", "score")
    return docs.withColumn(
        "pii_spans",
        transform(likely, lambda span: struct(*[span[n].alias(n) for n in fields])),
    )


def mask_pii(found: DataFrame) -> DataFrame:
    """Replace each of the ``pii_spans`` in ``text`` by its kind, as in ``[EMAIL]``.

    Overlapping spans go together, under the first one's kind. A text without spans stays as it is.
    """
    spans = col("pii_spans")

    def rebuild(characters: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def gap_and_mask(span: Column, at: Column) -> Column:
            mask = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= reach[at],
                concat(between(reach[at], span["start"]), mask),
            )

        tail = between(element_at(reach, -1), size(characters))
        return concat(array_join(transform(spans, gap_and_mask), ""), tail)

    ends = array_prefix_scan(spans["end"], greatest)
    masked = once(
        split("text", ""),
        lambda characters: once(ends, lambda reach: rebuild(characters, reach)),
    )
    return found.withColumn(
        "text", when(size(spans) > 0, masked).otherwise(col("text"))
    )


def _spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Split a text into gaps and matches in turn; the lengths of the pieces give the offsets."""

    def confirmed(pieces: Column, offsets: Column) -> Column:
        def span(at: Column) -> Column:
            sides = right(pieces[at - 1], lit(_CONTEXT_CHARS)), left(
                pieces[at + 1], lit(_CONTEXT_CHARS)
            )
            score = once(
                concat_ws(" ", *sides),
                lambda context: _score_match(recognizer, context),
            )
            return struct(
                offsets[at], lit(rank), offsets[at + 1], lit(recognizer.kind), score
            )

        matches = sequence(lit(1), size(pieces) - 1, lit(2))
        return transform(
            F.filter(matches, lambda at: recognizer.confirms(pieces[at])), span
        ).cast(_SPANS_TYPE)

    def locate(pieces: Column) -> Column:
        offsets = array_prefix_scan(transform(pieces, lambda piece: F.length(piece)))
        spans = once(offsets, lambda offsets: confirmed(pieces, offsets))
        return when(size(pieces) > 1, spans).otherwise(array().cast(_SPANS_TYPE))

    return once(
        split(regexp_replace(text, recognizer.pattern, f"{_MARK}$0{_MARK}"), _MARK),
        locate,
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    score = lit(recognizer.score)
    for words, change in (
        (recognizer.cues, _CUE_BONUS),
        (recognizer.doubts, -_DOUBT_PENALTY),
    ):
        if words:
            is_near = context.rlike(
                rf"(?iU)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
            )
            score += is_near.cast("int") * change
    return F.round(least(greatest(score, lit(0.0)), lit(1.0)), 6)
