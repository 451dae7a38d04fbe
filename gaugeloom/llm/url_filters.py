"""URL allow and block rules, implemented with DataFrame functions only.

With its labels reversed, a host is a prefix of all its subdomains: ``net.example.`` is a prefix of
``net.example.www.``. One sorted prefix scan finds the rule hosts that match each distinct address, and
a second finds the longest matching rule path for each of those hosts. Rules are never broadcast or
collected into a list, so their number is unlimited, even for a single host.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.llm.documents import join_lookup
from gaugeloom.llm.prefix_sweep import with_prefix_stack
from gaugeloom.scratch import checkpoint_with_cleanup

VERDICTS = ("allow", "block")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow", url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule`` (host and path), and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased, and includes
    any port or user info. The path ends at ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL path; a null path matches every path. The longest rule takes precedence,
    then the longer host, then ``block``. If none matches, ``rule`` is null and the verdict is ``default``.
    Rules without a host, or with a verdict other than ``allow`` or ``block``, are ignored.

    All rows and other columns are preserved; existing columns with an output name are overwritten.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    url = F.coalesce(F.col(url_col), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})
    address = F.struct("host", "path")
    addresses = (
        parsed.select("host", "path").distinct().select(address.alias("address"))
    )
    matches = checkpoint_with_cleanup(
        lambda: _match_rules(addresses, _deduplicate_rules(rules))
    )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        return {
            "rule": matched["rule"],
            "verdict": F.coalesce(matched["verdict"], F.lit(default)),
        }

    return join_lookup(parsed, address, matches, build_output_columns)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate by host and path, preferring ``block``."""
    return (
        rules.filter(
            F.col("host").rlike(r"\A[^/]+\z") & F.col("verdict").isin(*VERDICTS)
        )
        .groupBy(
            _lower_ascii(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each matched address, with the address as ``key``."""
    url_host_key = _host_key(F.col("address.host"))
    url_path = F.col("address.path")
    rule_host_key = _host_key(F.col("host"))
    host_matches = with_prefix_stack(
        addresses.withColumn("key", _canonical_key(url_host_key, url_path)),
        rules.select(
            rule_host_key.alias("key"), rule_host_key.alias("frame")
        ).distinct(),
    )

    rule = F.concat("host", "path")
    precedence = F.length(rule).alias("length"), F.length("host").alias("host_length")
    frame = F.struct(*precedence, rule.alias("rule"), "verdict")
    # Many subdomains may share one path. To avoid skew, append the host so they can fall into different blocks.
    key = F.concat(
        _canonical_key(F.col("enclosing"), url_path), F.lit("#"), url_host_key
    )
    path_matches = with_prefix_stack(
        host_matches.select("address", F.explode("stack").alias("enclosing")).select(
            "address", key.alias("key")
        ),
        rules.filter(~F.col("path").contains("#")).select(
            _canonical_key(rule_host_key, F.col("path")).alias("key"),
            frame.alias("frame"),
        ),
    )
    return (
        path_matches.filter(F.size("stack") > 0)
        .groupBy(F.col("address").alias("key"))
        .agg(F.max(F.element_at("stack", -1)).alias("best"))
        .select("key", "best.rule", "best.verdict")
    )


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _canonical_key(host_key: Column, path: Column) -> Column:
    """Concatenate host key and path with a slash, which is a safe delimiter because no host contains one."""
    return F.concat(host_key, F.lit("/"), path)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
