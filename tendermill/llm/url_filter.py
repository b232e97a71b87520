"""Rule-based URL filtering that propagates blocks to a page's aliases.

Redirects and canonical links form edges between URLs of the same page. Each connected component is a set of
aliases, and a block on any URL propagates to the rest of its component. Page content is read once to extract
links and is never shuffled.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.llm import urls
from tendermill.llm.components import connected_components
from tendermill.llm.rows import ascii_lower, literal_table
from tendermill.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small rule table from (action, host, path prefix) tuples."""
    return literal_table(spark, rules, "action string, host string, path string")


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    assume_usual_redirects: bool = True,
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, `rule`, `verdict` and `blocked_alias` for each row of `pages`.

    `pages` has `page_id`, `url` and `html`, `rules` has `action` (allow or block), `host` and `path`, and
    `redirects`, such as a crawl log, has `source_url` and `target_url`. Other columns are ignored.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest `rule` applies, with
    ties resolved to allow. A directly matching rule sets the verdict, so an explicit allow overrides a blocked
    alias. An unmatched page is blocked if a rule blocks any of its aliases, crawled or not, and that alias is
    reported in `blocked_alias`; otherwise it is allowed. Aliases come from redirects, meta refresh tags, canonical
    links and, if `assume_usual_redirects` is set, implied redirects to the result of `urls.canonicalise_url`.

    A null URL, or one without `://`, has an empty host and path, has no aliases, and is allowed. Null or empty HTML
    has no links. Rules with an unknown action or no host are ignored, and a null path is treated as empty.
    Duplicate rows get identical results.
    """
    url = F.col("url")
    parsed_pages = pages.select(
        "page_id",
        "url",
        urls.normalise_url(url).alias("node"),
        urls.extract_redirect_targets(F.col("html")).alias("targets"),
    )
    parsed_pages = materialize(parsed_pages, "pages")

    page_targets = parsed_pages.withColumn("target", F.explode("targets"))
    edges = [page_targets.select("node", urls.resolve_url(url, F.col("target")))]
    if assume_usual_redirects:
        edges.append(parsed_pages.select("node", urls.canonicalise_url(url)))
    if redirects is not None:
        edges.append(
            redirects.select(
                *(
                    urls.normalise_url(F.col(column))
                    for column in ("source_url", "target_url")
                )
            )
        )
    aliases = connected_components(reduce(DataFrame.union, edges))

    nodes = parsed_pages.select("node").union(aliases.select("node")).distinct()
    rule_matches = materialize(_best_matching_rules(nodes, rules), "ruled")
    blocked_components = (
        rule_matches.filter(F.col("action") == BLOCK)
        .join(aliases, "node")
        .groupBy("component")
    )
    blocked_components = materialize(
        blocked_components.agg(
            F.substr(F.min("node"), F.lit(len("://") + 1)).alias("alias")
        ),
        "blocked",
    )
    inherited_blocks = aliases.join(blocked_components, "component").drop("component")

    # Both sides are materialized so that AQE can split partitions skewed by frequently crawled URLs.
    decisions = materialize(
        rule_matches.join(inherited_blocks, "node", "full"), "decisions"
    )
    return parsed_pages.join(decisions, "node", "left").select(
        "page_id",
        "url",
        urls.extract_host(url).alias("host"),
        urls.path(url).alias("path"),
        "rule",
        F.coalesce(
            "action", F.when(F.col("alias").isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        F.when(F.col("action").isNull(), F.col("alias")).alias("blocked_alias"),
    )


def _best_matching_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `node` with its highest-priority `rule` and `action`, omitting nodes that match no rule."""
    prefix = F.coalesce("path", F.lit("")).alias("prefix")
    rules = rules.select("action", ascii_lower(F.col("host")).alias("domain"), prefix)
    # Materialize the rules so Spark picks a broadcast join for a small table and a shuffle join for a large one.
    rules = materialize(
        rules.filter(F.col("action").isin(ALLOW, BLOCK) & (F.col("domain") != "")),
        "rules",
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1

    url_parts = nodes.select(
        "node",
        urls.extract_host(F.col("node")).alias("host"),
        urls.path(F.col("node")).alias("path"),
    )
    host_suffixes = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    domain_matches = url_parts.withColumn("domain", F.explode(host_suffixes)).join(
        rules, "domain"
    )
    rule = F.concat("domain", "prefix")
    sort_key = F.struct(
        (-F.length(rule)).alias("shortness"), F.col("action"), rule.alias("rule")
    )
    best_matches = (
        domain_matches.filter(F.startswith("path", "prefix"))
        .groupBy("node")
        .agg(F.min(sort_key).alias("best"))
    )
    return best_matches.select("node", "best.rule", "best.action")
