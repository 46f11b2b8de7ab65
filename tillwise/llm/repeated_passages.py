"""Deduplicate passages with a sparse word-level suffix array, keeping the first occurrence of each.

A word is removed if it lies in a window of ``min_words`` words that also occurs earlier in the corpus.

1. Select each window's minimiser: the n-gram, a third of the window long, with the smallest hash (the seed). Equal
   windows select the same seed at the same offset, so only suffixes that start at a minimiser are retained, about one
   in 18. Periodic text such as "0 0 0 ..." would retain nearly every suffix, so adjacent repeats are resolved here.
2. Drop suffixes whose seed is unique, since they cannot match, and fetch the surrounding words for the rest.
3. Sort the suffixes, compare neighbours to find their longest common prefix (LCP), and extend the matches to the
   left. If a match covers a whole window, every occurrence of that window except the first is a repeat.
4. Remove the repeats from their documents.

Hot seeds are salted (the ``lane`` column) to limit skew, and sorted suffixes are compared one batch at a time. When a
seed spans several salts or batches, the first occurrences from each are deduplicated afterwards by a 128-bit digest
of the window. Everything else is compared word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.planning import hint_shuffle_join
from tillwise.llm.arrays import (
    lengths_to_bounds,
    parent_indices,
    factorize_pairs,
    python_values,
)
from tillwise.llm.joins import lookup_join
from tillwise.llm.text import TokenizedBatch, iter_slices, text_or_empty
from tillwise.sources.scratch import stage_as_parquet

# Documents are identified and ordered by these two columns: the id, and a text hash to break ties on duplicate ids.
_DOC_KEY = ["place", "text_hash"]
_DOC_KEY_SCHEMA = "place long, text_hash long"
_MAX_SORT_KEY = 2**63 - 1

# The multiplier is odd so that n-gram hashes wrap around without losing bits.
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15

_REMOVAL_SCHEMA = "text string, n_removed_words long, removed_spans array<struct<start: long, end: long>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_TYPE = pa.struct(
    {"text": pa.string(), "n_removed_words": pa.int64(), "removed_spans": _SPANS_TYPE}
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, lane_rows: int = 2000
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_removed_words`` and ``removed_spans`` for each row.

    Words are split on ASCII whitespace and compared byte for byte. Occurrences are ordered by id, then by position in
    the text. Spans are zero-based code point offsets into the original text. Whitespace after a removed span is also
    removed, as is whitespace before one that ends the text. ``lane_rows`` is the target row count per salt of a hot
    seed; it controls task size and does not affect the result.

    Null texts stay null, and texts without repeats are unchanged. Duplicate rows count as one document and all get
    its result. Different texts with the same id are ordered by hash, and null ids sort last. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    with_removals = _with_removals(docs.select("doc_id", "text"), min_words, lane_rows)
    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    return with_removals.select(
        "row.doc_id",
        F.coalesce("cut.text", "row.text").alias("text"),
        F.coalesce("cut.n_removed_words", F.lit(0)).alias("n_removed_words"),
        F.coalesce("cut.removed_spans", empty_spans).alias("removed_spans"),
    )


def rewrite_documents(
    docs: DataFrame, min_words: int = 50, lane_rows: int = 2000
) -> DataFrame:
    """Deduplicate ``text`` like ``remove_repeated_passages``, keeping all columns and dropping rows it empties."""
    with_removals = _with_removals(docs, min_words, lane_rows).where(
        ~F.col("cut.text").eqNullSafe("")
    )
    return with_removals.select(
        F.col("row").withField("text", F.coalesce("cut.text", "row.text")).alias("row")
    ).select("row.*")


def _with_removals(docs: DataFrame, min_words: int, lane_rows: int) -> DataFrame:
    """Return each input ``row`` with its removal result in ``cut``, which is null if nothing is removed."""
    if min_words < 1:
        raise ValueError("min_words must be positive")
    matcher = _PassageMatcher(min_words, max(min_words // 3, 1))
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_SORT_KEY))
    keyed_docs = docs.select(sort_key, F.xxhash64("text"), F.struct("*")).toDF(
        *_DOC_KEY, "row"
    )
    text = text_or_empty("row.text").alias("text")

    seed_schema = f"{_DOC_KEY_SCHEMA}, seed long, position int, n_left int, n_right int"
    seeds = stage_as_parquet(
        keyed_docs.select(*_DOC_KEY, text).mapInArrow(
            matcher.retain_suffixes, seed_schema
        )
    )
    adjacent_repeats = seeds.where("seed IS NULL").selectExpr(
        *_DOC_KEY, "position AS start", "position + n_right AS stop"
    )
    candidate_set = F.collect_set(
        F.struct("seed", "lane", "position", "n_left", "n_right")
    ).alias("wanted")
    candidates = (
        _find_shared_seeds(seeds.where("seed IS NOT NULL"), lane_rows)
        .groupBy(*_DOC_KEY)
        .agg(candidate_set)
    )

    suffix_schema = f"{_DOC_KEY_SCHEMA}, seed long, lane int, position int, before binary, suffix binary"
    # Carry all columns through so that this join and the final one reuse a single shuffle of the documents.
    suffixes = keyed_docs.join(hint_shuffle_join(candidates), _DOC_KEY).select(
        *_DOC_KEY, text, "wanted", F.col("row").dropFields("text")
    )
    suffixes = suffixes.mapInArrow(matcher.fetch_words, suffix_schema)
    suffix_array = suffixes.repartition("seed", "lane").sortWithinPartitions(
        "seed", "suffix"
    )
    windows = suffix_array.mapInArrow(
        matcher.compare, f"{_DOC_KEY_SCHEMA}, start int, stop int, digest binary"
    )

    # Confirmed repeats have a null digest. They go through the same shuffle, salted by document to avoid skew.
    is_confirmed = F.col("digest").isNull()
    digest_window = Window.partitionBy(
        "digest", F.when(is_confirmed, F.hash(*_DOC_KEY))
    ).orderBy(*_DOC_KEY, "start")
    repeats = windows.withColumn("rank", F.rank().over(digest_window)).where(
        is_confirmed | (F.col("rank") > 1)
    )
    repeats = repeats.select(*adjacent_repeats.columns).union(adjacent_repeats)
    ranges = repeats.groupBy(*_DOC_KEY).agg(
        F.array_sort(F.collect_set(F.array("start", "stop"))).alias("ranges")
    )

    remove_ranges_udf = F.arrow_udf(
        _remove_ranges_batch, _REMOVAL_SCHEMA
    ).asNondeterministic()
    affected_text = F.when(F.col("ranges").isNotNull(), text)
    return keyed_docs.join(hint_shuffle_join(ranges), _DOC_KEY, "left").select(
        "row", remove_ranges_udf(affected_text, "ranges").alias("cut")
    )


def _find_shared_seeds(seeds: DataFrame, lane_rows: int) -> DataFrame:
    """Return the rows whose seed occurs more than once, with a salt (``lane``) for seeds too frequent for one task.

    Hot seeds are already known to be shared, so they bypass the semi join, which they would otherwise skew.
    """
    shared_seeds = stage_as_parquet(seeds.groupBy("seed").count().where("count > 1"))
    n_salts = F.ceil(F.col("count") / lane_rows).cast("int").alias("n_lanes")
    hot_seeds = shared_seeds.where(F.col("count") > lane_rows).select("seed", n_salts)
    position_hash = F.hash(*_DOC_KEY, "position")
    salted = lookup_join(
        seeds, hot_seeds, ["seed"], position_hash, hot_seeds.count()
    ).withColumn("lane", F.pmod(position_hash, "n_lanes"))
    infrequent = salted.where("n_lanes IS NULL").join(
        hint_shuffle_join(shared_seeds), "seed", "semi"
    )
    return infrequent.unionByName(salted.where("n_lanes IS NOT NULL"))


@dataclass(frozen=True)
class _PassageMatcher:
    window_words: int
    seed_words: int

    @property
    def seeds_per_window(self) -> int:
        return self.window_words - self.seed_words + 1

    def retain_suffixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each text's minimisers. The windows that select one lie within ``n_left`` and ``n_right`` words of it.

        A row with a null seed represents a run of adjacent repeats, all of whose words are duplicates.
        """
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            words = TokenizedBatch(chunk["text"])
            if words.counts.max() < self.window_words:
                continue
            seeds = np.zeros(len(words) - self.seed_words + 1, np.uint64)
            for shifted in sliding_window_view(words.hashes(), len(seeds)):
                seeds += shifted
                seeds *= np.uint64(_ROLLING_HASH_BASE)
            end_text_idx = words.text_of[self.window_words - 1 :]
            window_starts = np.flatnonzero(
                words.text_of[: len(end_text_idx)] == end_text_idx
            )
            blocks = np.array_split(
                sliding_window_view(seeds, self.seeds_per_window),
                len(seeds) // 8192 + 1,
            )
            minimisers = (
                window_starts
                + np.concatenate([block.argmin(axis=1) for block in blocks])[
                    window_starts
                ]
            )
            positions, first_window, n_windows = np.unique(
                minimisers, return_index=True, return_counts=True
            )
            start = window_starts[first_window]
            stop = window_starts[first_window + n_windows - 1] + self.window_words
            is_new = ~_flag_adjacent_repeats(
                words, seeds[positions], positions, start, stop
            )
            yield _places(
                chunk,
                words,
                seeds[positions[is_new]].view(np.int64),
                positions[is_new],
                start[is_new],
                stop[is_new],
            )

            run_starts, run_ends = (
                np.flatnonzero(np.diff(is_new, prepend=True, append=True))
                .reshape(-1, 2)
                .T
            )
            yield _places(
                chunk,
                words,
                pa.nulls(len(run_starts), pa.int64()),
                start[run_starts],
                start[run_starts],
                stop[run_ends - 1],
            )

    def fetch_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each candidate minimiser's left context (``before``) and ``suffix``, with a space after every word."""
        last_key = None
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            keys = list(
                zip(*(chunk[name].to_pylist() for name in _DOC_KEY), strict=True)
            )
            chunk, last_key = (
                chunk.filter(
                    [key != prev_key for key, prev_key in zip(keys, [last_key, *keys])]
                ),
                keys[-1],
            )
            seed, salt, *position_cols = chunk["wanted"].flatten().flatten()
            text_idx = parent_indices(
                lengths_to_bounds(chunk["wanted"].value_lengths().to_numpy())
            )
            words = [
                text.split()
                for text in python_values(chunk["text"].cast(pa.large_binary()))
            ]
            left_contexts, suffixes = [], []
            for row, position, n_left, n_right in zip(
                text_idx,
                *(column.to_numpy().tolist() for column in position_cols),
                strict=True,
            ):
                left_contexts.append(
                    b" ".join(words[row][position - n_left : position]) + b" "
                )
                suffixes.append(
                    b" ".join(words[row][position : position + n_right]) + b" "
                )
            contexts = {
                "before": pa.array(left_contexts, pa.binary()),
                "suffix": pa.array(suffixes, pa.binary()),
            }
            yield _build_keyed_batch(
                chunk,
                text_idx,
                seed=seed,
                lane=salt,
                position=position_cols[0],
                **contexts,
            )

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare sorted suffixes, yielding word ranges of confirmed repeats and candidate windows with a digest."""
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["suffix"], 1 << 20)
        ):
            position = chunk["position"].to_numpy()
            seed = chunk["seed"].to_numpy()
            in_bounds, is_repeat = self._match_windows(chunk)

            rows = np.flatnonzero(is_repeat.any(axis=1))
            min_offset = is_repeat[rows].argmax(axis=1)
            max_offset = (
                self.seeds_per_window - 1 - is_repeat[rows, ::-1].argmax(axis=1)
            )
            confirmed = {
                "start": position[rows] - max_offset,
                "stop": position[rows] - min_offset + self.window_words,
            }
            yield _build_keyed_batch(
                chunk,
                rows,
                **_cast_to_int32(confirmed),
                digest=pa.nulls(len(rows), pa.binary()),
            )

            may_span_chunks = (
                np.asarray(chunk["lane"].is_valid())
                | (seed == seed[0])
                | (seed == seed[-1])
            )
            rows, left_offsets = np.nonzero(
                in_bounds & ~is_repeat & may_span_chunks[:, None]
            )
            candidates = {
                "start": position[rows] - left_offsets,
                "stop": position[rows] - left_offsets + self.window_words,
            }
            yield _build_keyed_batch(
                chunk,
                rows,
                **_cast_to_int32(candidates),
                digest=self._digests(chunk, rows, left_offsets),
            )

    def _match_windows(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks by suffix and left offset: whether the window was fetched, and whether it is a repeat."""
        left = TokenizedBatch(batch["before"])
        right = TokenizedBatch(batch["suffix"])
        right_offsets = np.arange(self.window_words)
        suffix_codes = right.codes.take(
            right.bounds[:-1, None] + right_offsets, mode="clip"
        )
        suffix_codes[right_offsets >= right.counts[:, None]] = -1
        matches_previous = (suffix_codes[1:] == suffix_codes[:-1]) & (
            suffix_codes[1:] >= 0
        )
        lcp_lengths = np.append(
            0, np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)
        )
        corpus_rank = np.lexsort(
            [batch[name].to_numpy() for name in ("position", *reversed(_DOC_KEY))]
        ).argsort()

        left_offsets = np.arange(self.seeds_per_window)
        in_bounds = (left_offsets <= left.counts[:, None]) & (
            self.window_words - left_offsets <= right.counts[:, None]
        )
        is_repeat = np.zeros_like(in_bounds)
        left_group = np.zeros(len(batch), np.int64)
        for offset in range(left.counts.max() + 1):
            if offset:
                word_codes = left.codes.take(left.bounds[1:] - offset, mode="clip") + 1
                left_group = factorize_pairs(
                    left_group, np.where(offset <= left.counts, word_codes, 0)
                )
            right_group = np.cumsum(lcp_lengths < self.window_words - offset)
            match_group = factorize_pairs(right_group, left_group)
            min_rank = np.full(len(batch), len(batch))
            np.minimum.at(min_rank, match_group, corpus_rank)
            is_repeat[:, offset] = in_bounds[:, offset] & (
                corpus_rank > min_rank[match_group]
            )
        return in_bounds, is_repeat

    def _digests(
        self, batch: pa.RecordBatch, rows: np.ndarray, left_offsets: np.ndarray
    ) -> pa.Array:
        words = {
            row: (
                batch["before"][row].as_py().split(),
                batch["suffix"][row].as_py().split(),
            )
            for row in set(rows)
        }
        digests = []
        for row, offset in zip(rows, left_offsets.tolist(), strict=True):
            left_context, suffix = words[row]
            window = (
                left_context[len(left_context) - offset :]
                + suffix[: self.window_words - offset]
            )
            digests.append(xxhash.xxh3_128_digest(b" ".join(window)))
        return pa.array(digests, pa.binary())


def _flag_adjacent_repeats(
    words: TokenizedBatch,
    seeds: np.ndarray,
    positions: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
) -> np.ndarray:
    """Flag minimisers whose context, from ``start`` to ``stop``, also surrounds the previous minimiser in their text.

    These are safe to skip: their windows are repeats, and anything that matches one also matches its earlier copy.
    """
    periods = np.diff(positions, prepend=positions[0])
    is_repeat = np.zeros(len(positions), bool)
    is_candidate = (
        (periods > 0)
        & (seeds == np.roll(seeds, 1))
        & (start - periods >= words.bounds[words.text_of[positions]])
    )
    for period in np.unique(periods[is_candidate]):
        rows = np.flatnonzero(is_candidate & (periods == period))
        mismatches = (
            np.flatnonzero(words.codes[period:] != words.codes[:-period]) + period
        )
        is_repeat[rows] = np.searchsorted(mismatches, start[rows]) == np.searchsorted(
            mismatches, stop[rows]
        )
    return is_repeat


def _places(
    batch: pa.RecordBatch,
    words: TokenizedBatch,
    seeds,
    positions: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
) -> pa.RecordBatch:
    """Build seed rows, converting batch-level word positions to positions within each text."""
    text_idx = words.text_of[positions]
    position_cols = {
        "position": positions - words.bounds[text_idx],
        "n_left": positions - start,
        "n_right": stop - positions,
    }
    return _build_keyed_batch(
        batch, text_idx, seed=seeds, **_cast_to_int32(position_cols)
    )


def _cast_to_int32(columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {name: values.astype(np.int32) for name, values in columns.items()}


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a record batch with the document keys of the given rows, followed by ``columns``."""
    return pa.record_batch(
        {name: batch[name].take(rows) for name in _DOC_KEY} | columns
    )


def _remove_ranges_batch(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    pairs = zip(python_values(texts.cast(pa.large_binary())), ranges, strict=True)
    removals = [
        text
        and _remove_ranges(text, text_ranges.values.flatten().to_numpy().reshape(-1, 2))
        for text, text_ranges in pairs
    ]
    return pa.array(removals, _REMOVAL_TYPE)


def _remove_ranges(text: bytes, ranges: np.ndarray) -> tuple:
    """Remove sorted, possibly overlapping word ranges. Return the remaining text, removed word count and spans."""
    words = TokenizedBatch(pa.array([text], pa.large_binary()))
    running_max_stop = np.maximum.accumulate(ranges[:, 1])
    is_span_start = np.append(True, ranges[1:, 0] > running_max_stop[:-1])
    span_starts = ranges[is_span_start, 0]
    span_stops = running_max_stop[np.roll(is_span_start, -1)]

    keep_starts = [0, *np.append(words.starts, len(text))[span_stops]]
    keep_ends = [*words.starts[span_starts], len(text)]
    kept_bytes = b"".join(
        text[start:end] for start, end in zip(keep_starts, keep_ends, strict=True)
    )
    spans = np.column_stack([words.starts[span_starts], words.ends[span_stops - 1]])
    spans -= np.searchsorted(np.flatnonzero(words.data >> 6 == 2), spans)
    remaining = kept_bytes.rstrip() if span_stops[-1] == len(words) else kept_bytes
    return (
        remaining.decode(),
        int((span_stops - span_starts).sum()),
        list(map(tuple, spans.tolist())),
    )
