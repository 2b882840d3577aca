"""URL filtering that propagates blocks to the aliases of an address, using only built-in functions.

Rules match addresses (normalised URLs) by host and path. Redirects and canonical links connect addresses into
components that serve the same content. An address that matches a rule keeps that rule's verdict, so an explicit allow
is never overridden. Any other address is blocked if a rule blocks any address in its component, crawled or not.

A null URL, or one without `://`, has an empty host and path, no rule and no aliases, and is allowed.
The full HTML is scanned for links, and null HTML has none. Every row, including duplicates, gets one verdict.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.graphs.components import with_component_roots
from gridledger.llm.frames import null_to_empty
from gridledger.operators.joins import attach
from gridledger.sources.scratch import leaving_only_the_result, materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Match comments and scripts too, so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


@leaving_only_the_result
def judge_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply `rules` to `pages` (page_id, url, html), returning page_id, host, path, rule, verdict and blocked_alias.

    `rules` has (verdict, host, path). A rule matches its host and all subdomains by path prefix. The longest
    match wins, and allow wins a tie. `redirects` (url, target) supplements the links extracted from the pages.
    `blocked_alias` is the blocked address from which a page with no matching rule inherited its verdict.
    """
    source_address = address(null_to_empty("url")).alias("address")
    crawled = materialize(
        pages.select("page_id", source_address, _extract_target_urls().alias("targets"))
    )
    raw_links = crawled.select("address", F.explode("targets").alias("target"))
    if redirects is not None:
        raw_links = raw_links.union(redirects.select(source_address, "target"))
    resolved = raw_links.select(
        F.col("address").alias("a"),
        _resolve_url(F.col("address"), F.col("target")).alias("b"),
    )
    links = materialize(resolved).filter("a <> '' AND b <> '' AND a <> b")

    addresses = (
        crawled.select("address")
        .union(links.selectExpr("explode(array(a, b))"))
        .distinct()
    )
    components = materialize(with_component_roots(addresses, "address", links))
    verdicts = materialize(
        attach(
            components,
            _select_best_rules(components.select("address"), rules),
            ["address"],
            "left",
        )
    )
    blocked = (
        verdicts.filter("verdict = 'block'")
        .groupBy("root")
        .agg(F.min("address").alias("blocked_alias"))
    )
    return attach(
        crawled.drop("targets"),
        attach(verdicts, blocked, ["root"], "left"),
        ["address"],
    ).select(
        "page_id",
        _extract_host(F.col("address")).alias("host"),
        _path(F.col("address")).alias("path"),
        "rule",
        F.expr(
            "coalesce(verdict, if(blocked_alias IS NULL, 'allow', 'block')) AS verdict"
        ),
        F.expr("if(rule IS NULL, blocked_alias, NULL) AS blocked_alias"),
    )


def address(url: Column) -> Column:
    """Normalise a URL to its host (lowercased), path and query, dropping the scheme and fragment."""
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return F.concat(_lower_ascii(host), path, query)


def _extract_host(address_col: Column) -> Column:
    return F.regexp_extract(address_col, r"^[^/?]*", 0)


def _path(address_col: Column) -> Column:
    return F.regexp_extract(address_col, r"^[^/?]*([^?]*)", 1)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _extract_target_urls() -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh tags."""

    def extract_target(tag: Column) -> Column:
        raw_url = F.concat(
            F.regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            F.regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        )
        return F.replace(raw_url, F.lit("&amp;"), F.lit("&"))

    return F.array_remove(
        F.transform(
            F.regexp_extract_all(null_to_empty("html"), F.lit(_TAG_PATTERN), 1),
            extract_target,
        ),
        "",
    )


def _resolve_url(base: Column, target: Column) -> Column:
    """Resolve `target` to an address relative to `base`. The result is empty for schemes such as `mailto:`."""

    def apply_segment(segments: Column, segment: Column) -> Column:
        parent = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", segments)
            .otherwise(F.array_append(segments, segment))
        )

    path, query = (
        F.regexp_extract(target, r"^([^?#]*)([^#]*)", group) for group in (1, 2)
    )
    base_dir = F.coalesce(
        F.nullif(F.regexp_extract(_path(base), r"(?s)^.*/", 0), F.lit("")), F.lit("/")
    )
    absolute_path = F.when(path.startswith("/"), path).otherwise(
        F.concat(base_dir, path)
    )
    segments = F.split(F.regexp_replace(absolute_path, r"/\.\.?\z", "$0/"), "/")
    resolved_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return (
        F.when(
            target.rlike(r"^([A-Za-z][\w+.-]*:)?//"),
            address(F.concat(F.lit(":"), target)),
        )
        .when(target.rlike(r"^([A-Za-z][\w+.-]*:|#|\z)"), "")
        .otherwise(
            F.concat(
                _extract_host(base),
                F.when(path == "", _path(base)).otherwise(resolved_path),
                query,
            )
        )
    )


def _select_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence rule for each address that matches any.

    Each address is looked up once per distinct path length among its hosts' rules, rather than once per rule.
    """
    rules = rules.filter("verdict IN ('allow', 'block') AND host <> ''").select(
        "verdict",
        _lower_ascii(F.col("host")).alias("host"),
        null_to_empty("path").alias("path"),
    )
    max_labels = rules.select(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    host = _extract_host(F.col("address"))
    path = _path(F.col("address"))
    domains = F.array_distinct(
        F.array(
            *(F.substring_index(host, ".", count) for count in range(-max_labels, 0))
        )
    )
    prefix_lengths = rules.select("host", F.length("path").alias("length")).distinct()
    candidates = attach(
        addresses.select("address", F.explode(domains).alias("host")),
        prefix_lengths,
        ["host"],
    )
    matches = attach(
        candidates.select(
            "address", "host", F.left(path, F.col("length")).alias("path")
        ),
        rules,
        ["host", "path"],
    )
    best_rule = F.expr(
        "min(struct(-length(host || path), verdict, host || path AS rule)) AS best"
    )
    return (
        matches.groupBy("address")
        .agg(best_rule)
        .select("address", "best.rule", "best.verdict")
    )
