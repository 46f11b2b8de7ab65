"""Extract article text from web pages using wrapper induction, with one wrapper inferred per host from all its pages.

For each text slot in a site's template, the wrapper records the text length, the link text length and whether the
text varies between pages. The article is the element with the most non-template prose. Boilerplate elements, link
lists and slots with constant text are removed from it.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import python_values
from tillwise.llm.html_tokens import (
    BOILERPLATE_PREFIX,
    HEADINGS,
    PROSE_TAGS,
    TEXT,
    tag_from_label,
    tokenize,
)
from tillwise.llm.joins import salted_lookup
from tillwise.llm.text import iter_slices, text_or_empty
from tillwise.llm.wrappers import (
    GROUP,
    Evidence,
    Pattern,
    copy_wrapper_stats,
    generalise,
    build_page_pattern,
    prune,
)
from tillwise.settings import MAX_BROADCAST_ROWS
from tillwise.sources.scratch import stage_as_parquet

# Each host's layouts are first merged within this many salt buckets, then the per-bucket wrappers are merged.
_SALT_BUCKETS = 256
# Wrappers are pruned to this size. No content is lost: pruned nodes fall back to the page's own statistics.
_MAX_WRAPPER_PARTS = 1000
_MAX_BUFFERED_PARTS = 100_000
# Assumed row size for converting the broadcast row limit into a byte limit for wrappers.
_BYTES_PER_NARROW_ROW = 64

_MIN_PAGES_FOR_TEMPLATE_TEXT = 3
_MAX_LINK_SHARE = 0.8
_TEMPLATE_TEXT_WEIGHT = 0.1
_FURNITURE_WEIGHT = 0.01
_ARTICLE_WEIGHT = 5
_TITLE_WEIGHT = 3


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the article from each row of ``pages``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Text blocks are joined by a single space in document order. ``wrappers`` may be a saved ``infer_wrappers`` result.
    Null or empty HTML, or a page with only boilerplate, produces an empty string. A page with no host or wrapper is
    scored using its own statistics. Ties go to the first element. Duplicate rows and rows with a null id are preserved,
    and duplicates of a page do not cause its text to be classified as template text. Other columns are ignored.
    """
    wrappers = stage_as_parquet(
        infer_wrappers(pages)
        if wrappers is None
        else wrappers.select("host", "wrapper")
    )
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        _host_column(),
        _html_column(),
    )
    n_bytes = (
        wrappers.agg(F.sum(F.octet_length("wrapper") + F.octet_length("host"))).first()[
            0
        ]
        or 0
    )
    if n_bytes <= MAX_BROADCAST_ROWS.of(pages.sparkSession) * _BYTES_PER_NARROW_ROW:
        rows = rows.join(F.broadcast(wrappers), "host", "left")
    else:
        rows = salted_lookup(rows, wrappers, ["host"], "page_id")
    text = F.arrow_udf(_extract_batch, "string").asNondeterministic()("html", "wrapper")
    return rows.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` (see ``Pattern.from_json``) per ``host``, independent of partitioning and row order.

    Pages are pre-aggregated by layout, so a host's shuffle cost depends on its distinct layouts, not its page count.
    """
    schema = "host string, lane long, layout long, wrapper string"
    layouts = (
        pages.select(_host_column(), _html_column())
        .where("host IS NOT NULL")
        .mapInArrow(_aggregate_layouts, schema)
    )
    for keys in (["host", "lane"], ["host"]):
        layouts = (
            layouts.repartition(*keys)
            .sortWithinPartitions(*keys, "layout")
            .mapInArrow(_merge_bucket_layouts, schema)
        )
    return layouts.select("host", "wrapper")


def extract_page_text(html: str, wrapper: Pattern | None = None) -> str:
    """Extract the article text from a single page."""
    tokens, blocks = tokenize(html)
    page = build_page_pattern(tokens, blocks)
    if wrapper:
        copy_wrapper_stats(page, wrapper)
    article = _find_article(page)
    slots, titles = list(_iter_content_slots(article)), [
        node.children[0] for node in article.walk() if node.label == "h1"
    ]
    template_slots = {
        slot for slot in slots if _is_template_text(slot.evidence, page.evidence.pages)
    }.difference(titles)
    if 2 * sum(slot.evidence.chars for slot in template_slots) < sum(
        slot.evidence.chars for slot in slots
    ):
        slots = [slot for slot in slots if slot not in template_slots]
    return " ".join(
        blocks[idx].text for idx in sorted(idx for slot in slots for idx in slot.blocks)
    )


def _host_column() -> Column:
    host = F.regexp_extract(
        text_or_empty("url"), r"^\s*(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(host), F.lit("")).alias("host")


def _html_column() -> Column:
    return text_or_empty("html").alias("html")


def _iter_rows(
    batches: Iterator[pa.RecordBatch], largest_column: str
) -> Iterator[tuple]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[largest_column])
    ):
        yield from zip(*map(python_values, chunk.columns), strict=True)


def _to_record_batches(
    wrappers: Iterable[tuple[str, int, int, Pattern]],
) -> Iterator[pa.RecordBatch]:
    for _, group in groupby(enumerate(wrappers), lambda item: item[0] // 256):
        rows = [(*key, wrapper.to_json()) for _, (*key, wrapper) in group]
        yield pa.record_batch(
            list(zip(*rows, strict=True)), ["host", "lane", "layout", "wrapper"]
        )


def _aggregate_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = _iter_rows(batches, "html")
    while layouts := _aggregate_next_chunk(rows):
        yield from _to_record_batches(
            (host, layout % _SALT_BUCKETS, layout, pattern)
            for (host, layout), pattern in layouts.items()
        )


def _aggregate_next_chunk(rows: Iterator[tuple]) -> dict[tuple[str, int], Pattern]:
    """Aggregate pages by host and layout until the buffer is full or the input is exhausted."""
    layouts, n_nodes = {}, 0
    for host, html in rows:
        page = build_page_pattern(*tokenize(html))
        key = (host, xxhash.xxh3_64_intdigest(str(page).encode()) >> 1)
        nodes = page.walk()
        for node in nodes:
            node.blocks = []
        if key in layouts:
            generalise(layouts[key], page)
        else:
            layouts[key], n_nodes = page, n_nodes + len(nodes)
            if n_nodes > _MAX_BUFFERED_PARTS:
                break
    return layouts


def _merge_bucket_layouts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge the sorted layouts of each host and salt bucket (``lane``), emitting each bucket as a layout in bucket 0."""

    def merge_bucket(rows: Iterable[tuple]) -> Pattern:
        by_layout = (
            map(Pattern.from_json, map(itemgetter(3), group))
            for _, group in groupby(rows, itemgetter(2))
        )
        layouts = (reduce(generalise, patterns) for patterns in by_layout)
        return reduce(
            lambda wrapper, layout: prune(
                generalise(wrapper, layout), _MAX_WRAPPER_PARTS
            ),
            layouts,
        )

    buckets = groupby(_iter_rows(batches, "wrapper"), itemgetter(0, 1))
    return _to_record_batches(
        (host, 0, bucket, merge_bucket(rows)) for (host, bucket), rows in buckets
    )


def _extract_batch(htmls: pa.Array, wrappers: pa.Array) -> pa.Array:
    encoded_wrappers = wrappers.dictionary_encode()
    texts = [""] * len(htmls)
    wrapper_indices = encoded_wrappers.indices.fill_null(-1).to_numpy()
    for wrapper_idx, rows in groupby(
        wrapper_indices.argsort().tolist(), wrapper_indices.__getitem__
    ):
        wrapper = (
            Pattern.from_json(encoded_wrappers.dictionary[wrapper_idx].as_py())
            if wrapper_idx >= 0
            else None
        )
        for row in rows:
            texts[row] = extract_page_text(htmls[row].as_py(), wrapper)
    return pa.array(texts, pa.string())


def _is_template_text(stats: Evidence, n_site_pages: int) -> bool:
    """Return whether a slot has constant text and appears on most of a site's pages, not just duplicates of one."""
    is_common = stats.pages >= max(_MIN_PAGES_FOR_TEMPLATE_TEXT, n_site_pages / 2)
    return (
        is_common
        and stats.least_text == stats.greatest_text
        and stats.least_page != stats.greatest_page
    )


def _is_inline_content(node: Pattern) -> bool:
    """Return whether a node is part of its parent's body text rather than a separate page region."""
    if node.label in PROSE_TAGS or node.label in (TEXT, GROUP):
        return True
    is_paragraph = len(node.children) == 1 and node.children[0].label == TEXT
    is_section = tag_from_label(node.label) == "section"
    return (
        node.repeated
        and (is_paragraph or is_section)
        and not node.label.startswith(BOILERPLATE_PREFIX)
    )


def _weighted_prose_length(node: Pattern, n_site_pages: int) -> float:
    """Return a node's body text length across all pages, excluding links and down-weighting template text."""
    if node.label != TEXT:
        return sum(
            _weighted_prose_length(child, n_site_pages)
            for child in node.children
            if _is_inline_content(child)
        )
    weight = (
        _TEMPLATE_TEXT_WEIGHT if _is_template_text(node.evidence, n_site_pages) else 1
    )
    return weight * (node.evidence.chars - node.evidence.link_chars)


def _has_title(node: Pattern) -> bool:
    return any(
        descendant.label == "h1"
        for child in node.children
        for descendant in (child, *child.children)
    )


def _iter_candidate_regions(
    path: list[Pattern], weight: float
) -> Iterator[tuple[float, list[Pattern]]]:
    """Yield the score and path of each candidate article element."""
    node = path[-1]
    tag = tag_from_label(path[-1].label)
    if node.label.startswith(BOILERPLATE_PREFIX):
        # An element flagged as boilerplate, such as a form or one named layout-sidebar, may wrap the whole page.
        if tag in ("header", "footer", "nav", "aside") or not {"h1", "p"} <= {
            inner.label for inner in node.walk()
        }:
            return
        weight *= _FURNITURE_WEIGHT
    if tag in ("main", "article"):
        weight *= _ARTICLE_WEIGHT
    if not _is_inline_content(node):
        score = (
            weight
            * _weighted_prose_length(node, path[0].evidence.pages)
            / node.evidence.instances
        )
        yield score * (
            _TITLE_WEIGHT if any(child.label == "h1" for child in node.children) else 1
        ), path
    for child in node.children:
        if child.label not in (TEXT, "p"):
            yield from _iter_candidate_regions([*path, child], weight)


def _find_article(page: Pattern) -> Pattern:
    """Return the top-scoring region, expanded to its enclosing ``<article>`` or else a nearby ancestor with a title."""
    _, path = max(_iter_candidate_regions([page], 1), key=itemgetter(0))
    articles = (
        node for node in reversed(path) if tag_from_label(node.label) == "article"
    )
    nodes_with_title = (node for node in reversed(path[1:][-3:]) if _has_title(node))
    return next(articles, None) or next(nodes_with_title, path[-1])


def _iter_content_slots(node: Pattern) -> Iterator[Pattern]:
    """Yield a node's text slots, skipping boilerplate and link lists outside paragraphs and headings.

    Titles are kept even when they are inside the article's header.
    """
    for child in node.children:
        if child.label == TEXT:
            is_link_list = (
                child.evidence.link_chars > _MAX_LINK_SHARE * child.evidence.chars
            )
            if node.label == "p" or node.label in HEADINGS or not is_link_list:
                yield child
        elif not child.label.startswith(BOILERPLATE_PREFIX):
            yield from _iter_content_slots(child)
        elif node.label != "html" and "header" in child.label:
            for title in (
                descendant for descendant in child.walk() if descendant.label == "h1"
            ):
                yield from _iter_content_slots(title)
