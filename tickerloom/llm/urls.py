"""Column expressions for parsing URLs."""

from __future__ import annotations

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    least,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    translate,
    try_element_at,
    when,
)

# Most country-code TLDs that register third-level domains use one of these second-level labels.
_COUNTRY_SUFFIX = r"(?:^|\.)((?:ac|co|com|edu|gov|net|org)\.[a-z]{2})\z"
_IP_ADDRESS = r"\A(?:[0-9.]+|\[.*\])\z"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment. Empty if the URL has no ``://``."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def host_and_parents(host: Column, max_labels: int) -> Column:
    """Return the host and its parent domains with at most ``max_labels`` labels, e.g. ``[c, b.c, a.b.c]`` for ``a.b.c``."""
    n_labels = least(size(split(host, r"\.")), lit(max_labels))
    return transform(
        sequence(lit(1), n_labels), lambda count: _last_labels(host, count)
    )


def parse_host_hierarchy(
    host: Column, public_suffixes: Collection[str] = ()
) -> dict[str, Column]:
    """Parse a host into its public ``suffix``, registered ``domain`` and ``name`` (no userinfo, port or trailing dot).

    The suffix is the longest match in ``public_suffixes``, falling back to a common country-code
    second-level domain such as ``com.br``, then to the last label. An IP address is treated as its
    own domain with an empty suffix.
    """
    hostname = regexp_replace(host, r"(?s)\A.*@|\.?(?::[0-9]*)?\z", "")
    max_labels = 1 + max((suffix.count(".") for suffix in public_suffixes), default=0)
    matching_suffixes = F.filter(
        host_and_parents(hostname, max_labels),
        lambda parent: parent.isin(*public_suffixes),
    )
    country_suffix = nullif(regexp_extract(hostname, _COUNTRY_SUFFIX, 1), lit(""))
    suffix = coalesce(
        try_element_at(matching_suffixes, lit(-1)),
        country_suffix,
        _last_labels(hostname, lit(1)),
    )
    domain = _last_labels(hostname, size(split(suffix, r"\.")) + 1)
    is_ip_address = hostname.rlike(_IP_ADDRESS)
    return {
        "suffix": when(is_ip_address, "").otherwise(suffix),
        "domain": when(is_ip_address, hostname).otherwise(domain),
        "name": hostname,
    }


def _last_labels(host: Column, count: Column) -> Column:
    return call_function("substring_index", host, lit("."), -count)
