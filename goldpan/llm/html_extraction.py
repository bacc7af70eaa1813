"""Main text extraction from web pages, using per-host wrapper induction based on DOM tree alignment.

Each host's pages are clustered into layouts by their outlines, and one sample page represents each layout. Every page
is aligned with its sample using simple tree matching, and the alignments are aggregated per node. Nodes with constant
text are treated as template; the node that most pages fill with their own body text is the content slot. A final pass
realigns each page and extracts that slot.

Menus, ads and comments often vary as much as articles do, so elements explicitly marked as such, like ``nav``, are
removed before matching. Names such as 'sidebar' are only hints, applied once the constant text is known: they never
remove the article or its ancestors. Within the article, a container with a boilerplate-like name or a row of links is
removed only if the alignment also finds it on other pages. Only counts are grouped by host, so skewed hosts are safe.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    lower,
    max_by,
    regexp_extract,
    size,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from goldpan.llm.execution import make_batch_udf, map_batches, stored, sanitize_text
from goldpan.llm.kernels.wrappers import (
    VOTES_SCHEMA,
    OutlineHasher,
    SampleSerializer,
    extract,
    vote,
)
from goldpan.plans.lookup import Lookup
from goldpan.plans.ranking import top_k
from goldpan.plans.workspace import materialize, materialize_with_metrics

# Cost of shuffling and parsing one page, relative to an ordinary row.
PAGE_COST = 200

# Maximum number of candidate outlines per host in one clustering round. The rest are deferred to the next round.
MAX_CANDIDATES_PER_ROUND = 512

# Layout id of a host's most common outline. It is the default, so only pages with other layouts need a lookup entry.
_MAIN = 0

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a node as template.

    Its text must repeat on at least the fraction ``share`` of aligned pages, across at least ``articles`` distinct
    articles.
    """

    articles: int
    share: float


def extract_main_text(
    pages: DataFrame,
    layouts: int = 4,
    for_blocks: TemplateThresholds = TemplateThresholds(articles=2, share=0.6),
    for_prose: TemplateThresholds = TemplateThresholds(articles=7, share=0.95),
) -> DataFrame:
    """Extract the article from each row's ``html``, returning ``page_id``, ``url`` and ``text``.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order with single spaces.
    Headings, paragraphs and list items must meet the stricter ``for_prose`` thresholds to count as template, since
    articles also quote one another. A constant heading between sections of an article is kept. All of a host's layouts
    are learned; ``layouts`` only sets the number of candidates in the first clustering round.

    Null or empty HTML produces empty text. If a page is the only one in its layout, extraction relies on its own markup
    and block weights. Pages without a host are grouped as one host. Null and duplicate ids are preserved, other columns
    are ignored, and an empty input produces no rows. If two articles have equal weight, the first is used. Pages are
    parsed in full regardless of length or depth, using about 1 KB of memory per block.
    """
    if layouts < 1:
        raise ValueError("layouts must be positive")
    host = regexp_extract(lower(trim(sanitize_text("url"))), _HOST_PATTERN, 1)
    pages = pages.select(
        "page_id", "url", host.alias("host"), sanitize_text("html").alias("html")
    )
    pages = pages.withColumn("draw", xxhash64("page_id", "url", "html"))
    outline_udf = make_batch_udf(pages.sparkSession, "array<long>", OutlineHasher)
    page_outlines = stored(
        pages.where("html != ''").select(
            "host", "draw", outline_udf("html").alias("paths")
        ),
        "outlines",
    )
    page_outlines = page_outlines.withColumn("signature", xxhash64("paths"))
    outlines = _cluster_layouts(page_outlines, layouts)
    samples = Lookup.of(_build_layout_samples(pages, outlines), matches="load")

    pages = _with_layout(pages, page_outlines, outlines)
    join_keys = ["host", "layout"]
    votes = map_batches(
        samples.attach_to(pages, join_keys), vote, from_arrow_schema(VOTES_SCHEMA)
    )
    wrappers = Lookup.of(
        samples.frame.join(
            _induce_wrappers(votes, for_blocks, for_prose), join_keys, "left"
        ),
        matches="load",
    )
    schema = pages.select("page_id", "url", col("html").alias("text")).schema
    return map_batches(wrappers.attach_to(pages, join_keys, "left"), extract, schema)


def _cluster_layouts(page_outlines: DataFrame, n_candidates: int) -> DataFrame:
    """Cluster each host's distinct outlines into layouts.

    Returns each outline with its page count (``pages``), its ``layout``, and the ``draw`` hash of that layout's sample
    (``sample_page``). Each round picks a growing number of candidates from the outlines that matched no earlier
    candidate, until all are assigned.
    """
    outlines = page_outlines.groupBy("host", "signature", "paths")
    pending_df = materialize(
        outlines.agg(count("*").alias("pages"), F.min("draw").alias("draw"))
    )
    assigned_dfs = []

    def record_assignments(round_df: DataFrame) -> DataFrame | None:
        round_df, metrics = materialize_with_metrics(
            round_df, left=count_if(col("layout").isNull())
        )
        assigned_dfs.append(round_df.where("layout IS NOT NULL").drop("paths"))
        return (
            round_df.where("layout IS NULL").drop("layout", "sample_page")
            if metrics["left"]
            else None
        )

    while pending_df is not None:
        pending_df = record_assignments(
            _assign_to_candidate_layouts(
                pending_df, n_candidates, is_first=not assigned_dfs
            )
        )
        if pending_df is not None:
            pending_df = record_assignments(_assign_singleton_layouts(pending_df))
        n_candidates = min(2 * n_candidates, MAX_CANDIDATES_PER_ROUND)
    return reduce(DataFrame.unionByName, assigned_dfs).withColumn(
        "load", col("pages") * PAGE_COST
    )


def _assign_to_candidate_layouts(
    outlines: DataFrame, n_candidates: int, is_first: bool
) -> DataFrame:
    """Assign each outline to the first candidate, if any, whose paths have a Jaccard similarity of at least 0.5.

    The candidates are the host's ``n_candidates`` most common outlines.
    """

    def is_similar(other: Column) -> Column:
        return 2 * size(array_intersect("paths", other["paths"])) >= size(
            array_union("paths", other["paths"])
        )

    layout = (
        when(lit(is_first) & (col("rank") == 1), _MAIN)
        .otherwise(col("signature"))
        .alias("layout")
    )
    candidates = top_k(
        outlines, ["host"], [desc("pages"), "draw"], n_candidates
    ).groupBy("host")
    candidates = candidates.agg(
        sort_array(collect_list(struct("rank", layout, "draw", "paths"))).alias("drawn")
    )
    host_lookup = Lookup.of(
        candidates.join(outlines.groupBy("host").count(), "host"), matches="count"
    )
    matched_df = host_lookup.attach_to(outlines, "host").withColumn(
        "alike", get(F.filter("drawn", is_similar), 0)
    )
    return matched_df.selectExpr(
        *outlines.columns, "alike.layout", "alike.draw AS sample_page"
    )


def _assign_singleton_layouts(outlines: DataFrame) -> DataFrame:
    """Give an outline its own layout if over half of its paths are unique to it.

    No other outline can be similar to it, so it does not need a candidate round.
    """
    paths = outlines.select(
        "host", "signature", explode("paths").alias("path")
    ).groupBy("host", "path")
    unique_paths = paths.agg(
        count("*").alias("owners"), F.min("signature").alias("signature")
    ).where("owners = 1")
    counts_df = outlines.join(
        unique_paths.groupBy("host", "signature").count(), ["host", "signature"], "left"
    )
    is_singleton = 2 * col("count") > size("paths")
    layout_cols = {
        "layout": when(is_singleton, col("signature")),
        "sample_page": when(is_singleton, col("draw")),
    }
    return counts_df.withColumns(layout_cols).drop("count")


def _build_layout_samples(pages: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return the total ``load`` and the ``sample`` tree per ``host`` and ``layout``, skipping single-page layouts."""
    n_others = count_if((col("pages") > 1) | (col("draw") != col("sample_page"))).alias(
        "others"
    )
    layouts = outlines.groupBy("host", "layout", "sample_page").agg(
        F.sum("load").alias("load"), n_others
    )
    sample_lookup = Lookup.of(
        layouts.where("others > 0").selectExpr(
            "host", "sample_page AS draw", "layout", "load"
        )
    )
    sample_pages = top_k(
        sample_lookup.attach_to(pages, ["host", "draw"]),
        ["host", "layout"],
        ["draw"],
        1,
    )
    serialize_udf = make_batch_udf(pages.sparkSession, "string", SampleSerializer)
    return sample_pages.select(
        "host", "layout", "load", serialize_udf("html").alias("sample")
    )


def _with_layout(
    pages: DataFrame, page_outlines: DataFrame, outlines: DataFrame
) -> DataFrame:
    """Add a ``layout`` column to ``pages`` based on each page's outline."""
    other_layouts = outlines.where(col("layout") != _MAIN).select(
        "host", "signature", "layout", "pages"
    )
    page_layouts = Lookup.of(other_layouts, matches="pages").attach_to(
        page_outlines, ["host", "signature"]
    )
    page_layouts = page_layouts.groupBy("host", "draw", "layout").agg(
        (count("*") * PAGE_COST).alias("load")
    )
    pages = Lookup.of(page_layouts, matches="load").attach_to(
        pages, ["host", "draw"], "left"
    )
    return pages.withColumn("layout", coalesce("layout", lit(_MAIN))).drop(
        "draw", "load"
    )


def _induce_wrappers(
    votes: DataFrame, for_blocks: TemplateThresholds, for_prose: TemplateThresholds
) -> DataFrame:
    """Aggregate votes into the ``template`` nodes and the majority ``slot``, if any, per ``host`` and ``layout``."""
    sums = [F.sum(name).alias(name) for name in ("aligned", "same", "chosen")]
    nodes = votes.groupBy("host", "layout", "node", "is_prose").agg(
        *sums, bit_or("witnesses").alias("witnesses")
    )
    meets_prose_thresholds, meets_block_thresholds = (
        (bit_count("witnesses") >= thresholds.articles)
        & (col("same") >= thresholds.share * col("aligned"))
        for thresholds in (for_prose, for_blocks)
    )
    is_constant = when(col("is_prose"), meets_prose_thresholds).otherwise(
        meets_block_thresholds
    )
    # Every voting page aligns with the root node, so the maximum alignment count equals the number of voting pages.
    has_majority = (2 * F.max("chosen") > F.max("aligned")) & (
        F.max(bit_count("witnesses")) >= for_blocks.articles
    )
    slot = when(has_majority, max_by("node", "chosen"))
    template = collect_list(when(is_constant, col("node")))
    return nodes.groupBy("host", "layout").agg(
        template.alias("template"), slot.alias("slot")
    )
