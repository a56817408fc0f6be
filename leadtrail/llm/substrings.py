"""Exact substring deduplication using suffix automata built over reference shards.

Text is streamed through an automaton to compute its matching statistics, and maximal matches at
least one window long are removed. The corpus is its own reference, so matching every document
against every shard would be quadratic. Routing makes it linear:

1. A window's *anchor* is its minimizer: the lowest-hashing n-gram, with n a third of the window.
   Identical windows have the same anchor, so a window with a unique anchor needs no matching.
2. Windows that share an anchor share a routing key (``home``), derived from the anchor's first
   occurrence. Routing keys are hash-partitioned into reference shards, and a passage is matched
   only against the automaton of its shard.
3. A hot anchor (``crowded``) would skew its shard. Its windows are routed by their own hashes
   instead, and only two occurrences of each are added to the reference. All are still streamed.

Hashes are used only for routing. The automata compare the actual words to decide what is removed.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from leadtrail.llm.frames import arrow_schema, map_batches, pack_rows, unpack_rows
from leadtrail.llm.suffix_automaton import SuffixAutomaton
from leadtrail.llm.words import (
    WordBatch,
    lengths_to_offsets,
    text_or_empty,
    merge_spans,
)
from leadtrail.operators.joins import (
    broadcast_if_small,
    lookup_join,
    repartition_for_fanout,
)
from leadtrail.scratch import stored

HOT_ANCHOR_THRESHOLD = 16
SHARD_KEY_BITS = 12
STREAMED_SHARDS_PER_TASK = 4
SPAN_SCHEMA = "digest binary, start long, end long"
DEDUPLICATED_TEXT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    text_col: str = "text",
    words_per_shard: int = 100_000,
    max_broadcast_words: int = 400_000,
) -> DataFrame:
    """Remove all occurrences of any sequence of ``window`` words that appears more than once.

    Duplicates are detected in the original input, both within and across documents. Adds
    ``kept_text``, ``n_words``, ``n_removed`` and ``removed_spans`` (half-open word ranges).
    Whitespace between the remaining words is preserved.

    Each reference shard holds about ``words_per_shard`` words. The automata are broadcast if the
    whole reference has at most ``max_broadcast_words`` words; otherwise each shard is sent only to
    the tasks that stream its passages. Both strategies give the same result.

    Returns one row per input row. Duplicate rows count as repeats, so all their words are removed
    unless they are shorter than a window. Null text has no words and stays null. Other columns are
    preserved unless an output column has the same name.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    full_text = text_or_empty(text_col)
    texts = docs.select(xxhash64(full_text).alias("text_key"), full_text.alias("text"))
    candidates = stored(_find_candidate_texts(texts, window), "suspects")
    passages = stored(_route_passages(candidates, window), "passages")

    reference_words = passages.where("copies > 0").agg(F.sum("n_words")).first()[0] or 0
    num_shards = max(math.ceil(reference_words / words_per_shard), 1)
    passages = passages.withColumn("shard", pmod(xxhash64("home"), num_shards)).drop(
        "home"
    )
    if reference_words <= max_broadcast_words:
        matches = _match_by_broadcast(passages, window)
    else:
        matches = _match_by_shard(passages, window, words_per_shard)
    spans = matches.groupBy("digest").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )

    packed_df = pack_rows(docs, digest=_digest(full_text))
    packed_df = packed_df.join(
        broadcast_if_small(stored(spans, "spans")), "digest", "left"
    )
    original_text = col("row")[text_col].cast("string")
    deduped_df = packed_df.select(
        "row",
        arrow_udf(_remove_spans, DEDUPLICATED_TEXT_SCHEMA)(
            original_text, "spans"
        ).alias("cut"),
    )
    deduped_df = deduped_df.select(
        "row", coalesce("cut.text", original_text).alias("kept_text"), "cut.*"
    )
    return unpack_rows(deduped_df, "kept_text", "n_words", "n_removed", "removed_spans")


def _digest(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))


def _window_sort_key() -> Column:
    """Return a corpus-wide sort key that keeps a text's consecutive windows adjacent."""
    return shiftright("text_key", 1) + col("start")


def _find_candidate_texts(texts: DataFrame, window: int) -> DataFrame:
    """Return the distinct texts that contain a repeated anchor.

    ``copies`` counts the text's occurrences, and ``runs`` lists its window ranges with such anchors.
    """
    schema = "anchor long, text_key long, start int, windows int"
    anchors = stored(
        map_batches(texts, partial(_compute_anchor_runs, window), schema), "anchors"
    )
    anchor_routes = (
        anchors.groupBy("anchor")
        .agg(
            F.count("*").alias("places"),
            F.min(shiftright(_window_sort_key(), SHARD_KEY_BITS)).alias("home"),
        )
        .where("places > 1")
        .select(
            "anchor", "home", (col("places") > HOT_ANCHOR_THRESHOLD).alias("crowded")
        )
    )
    runs = stored(
        lookup_join(anchors, anchor_routes, ["anchor"])
        .groupBy("text_key")
        .agg(collect_set(struct("start", "windows", "home", "crowded")).alias("runs")),
        "runs",
    )
    return (
        texts.join(broadcast_if_small(runs.select("text_key")), "text_key", "left_semi")
        .groupBy("text_key", "text")
        .agg(F.count("*").alias("copies"))
        .join(runs, "text_key")
    )


def _compute_anchor_runs(window: int, batch: pa.RecordBatch) -> dict:
    """Group each text's consecutive windows into runs that share an anchor position."""
    words = WordBatch(batch["text"])
    anchor_length = window // 3 + 1
    hashes = words.gram_hashes(anchor_length)
    minimizers = hashes >> 32 << 32 | np.arange(len(words), dtype=np.uint64)
    covered = 1
    ngrams_per_window = window - anchor_length + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minimizers[:-step] = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    starts = np.flatnonzero(words.remaining() >= window)
    anchor_positions = (minimizers[starts] & 0xFFFFFFFF).view(np.int64)
    run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    text_idx = words.text_of(starts[run_starts])
    return {
        "anchor": hashes[anchor_positions[run_starts]].view(np.int64),
        "text_key": batch["text_key"].take(text_idx),
        "start": starts[run_starts] - words.bounds[text_idx],
        "windows": np.diff(run_starts, append=len(starts)),
    }


def _route_passages(candidates: DataFrame, window: int) -> DataFrame:
    """Return the passages to match, with routing key (``home``) and reference count (``copies``)."""
    hot_runs = candidates.withColumn("runs", F.filter("runs", lambda run: run.crowded))
    windows = map_batches(
        hot_runs.where(size("runs") > 0),
        partial(_hash_windows, window),
        "hash long, text_key long, start int, copies long",
    )
    windows = stored(windows, "windows").withColumn("place", _window_sort_key())
    hash_stats = windows.groupBy("hash").agg(
        F.sum("copies").alias("places"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )
    is_first_or_last = col("place").isin(col("first"), col("last"))
    route = _route_struct(
        col("start"), lit(1), shiftright("first", SHARD_KEY_BITS), is_first_or_last
    )
    window_routes = (
        lookup_join(windows, hash_stats.where("places > 1"), ["hash"])
        .groupBy("text_key")
        .agg(collect_list(route).alias("by_window"))
    )
    anchor_routes = transform(
        F.filter("runs", lambda run: ~run.crowded),
        lambda run: _route_struct(run.start, run.windows, run.home, lit(True)),
    )
    routed_df = candidates.join(window_routes, "text_key", "left").select(
        _digest(col("text")).alias("digest"),
        "text",
        "copies",
        concat(anchor_routes, coalesce("by_window", array())).alias("runs"),
    )
    schema = "home long, digest binary, start long, n_words long, copies long, passage binary"
    return map_batches(routed_df, partial(_merge_windows_into_passages, window), schema)


def _route_struct(
    start: Column, num_windows: Column, routing_key: Column, in_reference: Column
) -> Column:
    fields = {
        "start": start,
        "windows": num_windows,
        "home": routing_key,
        "in_reference": in_reference,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _expand_runs_to_windows(
    words: WordBatch, runs: pa.ListArray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the starting word index and the run index of each distinct window in ``runs``."""
    flat_runs = runs.flatten()
    text_idx = runs.value_parent_indices().to_numpy()
    run_starts = flat_runs.field("start").to_numpy()
    # On a key collision, texts receive each other's runs, which may be out of bounds.
    counts = np.minimum(
        flat_runs.field("windows").to_numpy(),
        words.counts[text_idx] - window + 1 - run_starts,
    )
    counts = counts.clip(0)
    run_idx = np.repeat(np.arange(len(flat_runs)), counts)
    run_by_word = np.full(len(words), -1)
    run_by_word[
        (words.bounds[text_idx] + run_starts - lengths_to_offsets(counts)[:-1])[run_idx]
        + np.arange(len(run_idx))
    ] = run_idx
    starts = np.flatnonzero(run_by_word >= 0)
    return starts, run_by_word[starts]


def _hash_windows(window: int, batch: pa.RecordBatch) -> dict:
    words = WordBatch(batch["text"])
    starts, _ = _expand_runs_to_windows(words, batch["runs"], window)
    text_idx = words.text_of(starts)
    return {
        "hash": words.gram_hashes(window)[starts].view(np.int64),
        "text_key": batch["text_key"].take(text_idx),
        "start": starts - words.bounds[text_idx],
        "copies": batch["copies"].take(text_idx),
    }


def _merge_windows_into_passages(window: int, batch: pa.RecordBatch) -> dict:
    """Merge consecutive windows with the same route into passages that share no windows."""
    words = WordBatch(batch["text"])
    runs = batch["runs"].flatten()
    starts, run_idx = _expand_runs_to_windows(words, batch["runs"], window)
    text_idx = words.text_of(starts)
    routing_keys = runs.field("home").to_numpy()[run_idx]
    in_reference = runs.field("in_reference").to_numpy(zero_copy_only=False)[run_idx]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (
        (np.diff(starts + text_idx) > 1)
        | (np.diff(routing_keys) != 0)
        | np.diff(in_reference)
    )
    is_start = is_boundary[:-1]
    first_words = starts[is_start]
    last_words = starts[is_boundary[1:]] + window - 1
    text_idx = text_idx[is_start]
    byte_ranges = zip(
        words.starts[first_words].tolist(), words.ends[last_words].tolist()
    )
    return {
        "home": routing_keys[is_start],
        "digest": batch["digest"].take(text_idx),
        "start": first_words - words.bounds[text_idx],
        "n_words": last_words - first_words + 1,
        "copies": batch["copies"].to_numpy()[text_idx] * in_reference[is_start],
        "passage": [words.data[start:end].tobytes() for start, end in byte_ranges],
    }


def _match_by_broadcast(passages: DataFrame, window: int) -> DataFrame:
    """Match passages against broadcast automata.

    An automaton has at most two states and three edges per word, which bounds the broadcast size.
    """

    def build_pickled_automaton(shard: pa.Table) -> pa.Table:
        automaton = cloudpickle.dumps(_build_automaton(shard))
        return pa.table({"shard": shard["shard"][:1], "automaton": [automaton]})

    reference_shards = passages.where("copies > 0").groupBy("shard")
    automata_df = reference_shards.applyInArrow(
        build_pickled_automaton, "shard long, automaton binary"
    )
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(
        dict(automata_df.collect())
    )
    automata: dict[int, SuffixAutomaton] = {}

    def match_batch(batch: pa.RecordBatch) -> dict:
        for shard in set(batch["shard"].to_pylist()) - automata.keys():
            automata[shard] = pickle.loads(broadcast_automata.value[shard])
        return _find_maximal_matches(automata, batch, window)

    return map_batches(passages, match_batch, SPAN_SCHEMA)


def _match_by_shard(
    passages: DataFrame, window: int, words_per_shard: int
) -> DataFrame:
    """Group passages by shard and match them against that shard's automaton.

    A skewed shard is salted into slices: its reference is replicated to every slice, and the
    passages to match are split among them.
    """
    span_schema = arrow_schema(SPAN_SCHEMA)

    def match_slice(table: pa.Table) -> pa.Table:
        automata = {table["shard"][0].as_py(): _build_automaton(table)}
        return pa.table(
            _find_maximal_matches(automata, table.filter(table["own"]), window),
            span_schema,
        )

    num_slices = ceil(
        F.sum("n_words") / (STREAMED_SHARDS_PER_TASK * words_per_shard)
    ).alias("slices")
    assigned_slice = pmod(xxhash64("digest", "start"), col("slices"))
    all_slices = sequence(lit(0), col("slices") - 1)
    target_slices = when(col("copies") > 0, all_slices).otherwise(array(assigned_slice))
    salted_df = (
        lookup_join(
            passages,
            broadcast_if_small(passages.groupBy("shard").agg(num_slices)),
            ["shard"],
        )
        .withColumn("slice", explode(target_slices))
        .withColumn("own", col("slice") == assigned_slice)
    )
    groups = repartition_for_fanout(salted_df, "shard", "slice").groupBy(
        "shard", "slice"
    )
    return groups.applyInArrow(match_slice, SPAN_SCHEMA)


def _build_automaton(passages: pa.Table) -> SuffixAutomaton:
    rows = zip(passages["passage"].to_pylist(), passages["copies"].to_pylist())
    return SuffixAutomaton(
        (passage.split(), copies) for passage, copies in rows if copies
    )


def _find_maximal_matches(
    automata: dict[int, SuffixAutomaton],
    passages: pa.Table | pa.RecordBatch,
    window: int,
) -> dict:
    """Return the merged spans of each text covered by matches of at least ``window`` words."""
    spans_by_digest = defaultdict(list)
    columns = (
        passages[name].to_pylist() for name in ("shard", "digest", "start", "passage")
    )
    for shard, digest, start, passage in zip(*columns):
        lengths = np.array(automata[shard].matching_statistics(passage.split()))
        last_words = np.flatnonzero(lengths >= window)
        ends = start + last_words + 1
        spans_by_digest[digest].append(np.stack([ends - lengths[last_words], ends]))

    result = {"digest": [], "start": [], "end": []}
    for digest, spans in spans_by_digest.items():
        spans = np.hstack(spans)
        starts, ends = merge_spans(*spans[:, spans[0].argsort()])
        result["digest"] += [digest] * len(ends)
        result["start"] += starts.tolist()
        result["end"] += ends.tolist()
    return result


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove word spans and their trailing whitespace. ``text`` is null for unchanged rows."""
    words = WordBatch(texts)
    flat_spans = spans.flatten()
    span_offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    all_starts = flat_spans.field("start").to_numpy()
    all_ends = flat_spans.field("end").to_numpy()
    results = [(None, count, 0, []) for count in words.counts.tolist()]
    for row in np.flatnonzero(np.diff(span_offsets)):
        row_slice = slice(span_offsets[row], span_offsets[row + 1])
        starts, ends = merge_spans(all_starts[row_slice], all_ends[row_slice])
        text_start, text_end = words.text_offsets[row : row + 2]
        word_offsets = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]], text_end
        )
        kept_text = b"".join(
            words.data[a:b]
            for a, b in zip(
                [text_start, *word_offsets[ends]], [*word_offsets[starts], text_end]
            )
        )
        results[row] = (
            kept_text,
            words.counts[row],
            (ends - starts).sum(),
            list(zip(starts, ends)),
        )
    fields = {"text": texts.type, "n_words": pa.int64(), "n_removed": pa.int64()}
    return pa.array(results, pa.struct({**fields, "removed_spans": spans.type}))
