"""URL filtering with a small set of site rules and an arbitrarily large block list."""

import string
from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from trunkline.llm.bloom import build_bloom_filter
from trunkline.llm.frames import ScratchStorage, temp_column_name, with_struct_fields

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)\A(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|\z)"


class UrlRule(NamedTuple):
    """Allows or blocks the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        _extract_url_part(url, r"://([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, ``www.``, the host's trailing dot, ports 80 and 443, a trailing slash or
    ``index.html``, tracking parameters and the fragment. The remaining query parameters are sorted.
    """
    host = regexp_replace(
        url_host(url), r"\A(?:[^@]*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = regexp_replace(url_path(url), r"/(?:index\.html?)?\z", "")
    params = split(_extract_url_part(url, r"://[^?#]*(?:\?([^#]*))?"), "&")
    query = array_join(
        sort_array(
            F.filter(
                params,
                lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
            )
        ),
        "&",
    )
    return when(host != "", concat_ws("?", concat(host, path), nullif(query, lit(""))))


def filter_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Iterable[UrlRule] = (),
    bits_per_key: float = 16,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``rule``, ``listed`` and ``verdict`` (allow or block).

    The longest matching rule applies, with block taking precedence on ties. If no rule matches, a page is
    blocked when it is ``listed``: its canonical URL matches that of an entry in the single-column
    ``block_list``. A Bloom filter rules out most pages without a shuffle. Only candidate matches go through
    an exact shuffle hash join, which removes false positives; adaptive query execution handles skewed URLs.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed; such block list entries
    are ignored, as are duplicate entries. Duplicate pages get identical results. Other columns pass through,
    nulls included, unless an output column overwrites them. Either input may be empty.
    """
    scratch = ScratchStorage(pages.sparkSession, "url-filter")
    entry_col = temp_column_name()
    candidate_col = temp_column_name()
    entries = block_list.toDF("url").select(
        canonical_url(col("url").cast("string")).alias(entry_col)
    )
    entries = scratch.keep("entries", entries.distinct())

    url = col(url_col).cast("string")
    parts = {
        "host": url_host(url),
        "path": url_path(url),
        "canonical_url": canonical_url(url),
    }
    parsed = with_struct_fields(
        pages, struct(*(value.alias(name) for name, value in parts.items())), parts
    )
    probed = build_bloom_filter(entries, bits_per_key, scratch).probe(
        parsed, "canonical_url", candidate_col
    )
    candidates = probed.filter(col(candidate_col))
    joined = candidates.join(
        entries.hint("shuffle_hash"), col("canonical_url") == col(entry_col), "left"
    )
    all_pages = (
        probed.filter(~col(candidate_col))
        .withColumn(entry_col, lit(None).cast("string"))
        .union(joined)
    )

    rule = _longest_matching_rule(rules)
    listed = col(entry_col).isNotNull()
    verdict = coalesce(rule["verdict"], when(listed, "block").otherwise("allow"))
    return all_pages.withColumns(
        {"rule": rule["name"], "listed": listed, "verdict": verdict}
    ).drop(entry_col, candidate_col)


def _extract_url_part(url: Column, pattern: str) -> Column:
    return regexp_extract(coalesce(url, lit("")), pattern, 1)


def _longest_matching_rule(rules: Iterable[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    best_match = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    ):
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(
            host_matches & col("path").startswith(rule.path), rule_struct
        )
    return best_match
