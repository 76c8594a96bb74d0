"""Finding benchmark passages in training text by winnowing, in built-in functions only.

After Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003). The
fingerprint of a window of words is the least hash of the k-grams inside it. Neighbouring windows mostly
agree, so a text has far fewer fingerprints than words, and equal windows always agree, so none is missed.
Fingerprints are joined first. Each hit is then extended to the windows that chose it, whose words are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from firmtrace.functions.evaluation import let
from firmtrace.llm.corpus import ascii_lower, null_to_empty
from firmtrace.llm.shuffles import materialize_join_keys, stored

# Lower-case ASCII letters, digits, and all that is not ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, the ``spans`` hit and the sorted ``item_ids`` found.

    ``benchmark`` has ``item_id`` and ``text``. A word is hit if it lies in an occurrence of ``window``
    consecutive words of an item, or of a whole shorter item. Case of A to Z and ASCII punctuation are
    ignored. Spans are the longest stretches of hit words, counted from 0 with the ``end`` excluded.
    ``gram`` is the number of words hashed together, and changes no result.

    Texts are read whole; a null or empty one has no words and neither hits nor is hit. Repeated rows count
    once, on either side. Documents that share an id, or have none, are told apart by their texts. An item
    without an id hits words but is not listed. Without items nothing is hit, and without documents the result
    is empty. Other columns are ignored, whatever they are called.
    """
    scanned, hits = _find_benchmark_matches(documents, benchmark, window, gram)
    return scanned.join(hits, "key", "left").select(
        "key.doc_id",
        "n_words",
        coalesce(array_size("places"), lit(0)).cast("long").alias("n_hit"),
        coalesce(_consecutive_ranges(col("places")), array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """The rows in which ``find_contamination`` hits no word."""
    _, hits = _find_benchmark_matches(documents, benchmark, window, gram)
    tainted = materialize_join_keys(hits.select("key"))
    return documents.join(tainted, _key(documents) == tainted["key"], "left_anti")


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Every document's ``key`` with its ``n_words``, and those that are hit with their ``places`` and ``item_ids``."""
    items = benchmark.select("item_id", _words()).withColumn(
        "width", least(size("words"), lit(window))
    )
    widths = [
        row.width
        for row in items.select("width").distinct().take(window + 1)
        if row.width
    ] or [window]
    windows = stored(_build_benchmark_windows(items, widths, gram))
    known = materialize_join_keys(
        windows.select("fingerprint", lit(True).alias("known")).distinct()
    )

    texts = documents.select(_key(documents).alias("key"), "text")
    fingerprints = array_distinct(
        concat(*[_window_fingerprints(width, gram) for width in widths])
    )
    scanned = stored(
        texts.select("key", _words())
        .withColumn("n_words", size("words").cast("long"))
        .select("key", "n_words", explode_outer(fingerprints).alias("fingerprint"))
        .join(known, "fingerprint", "left")
        .groupBy("key", "n_words")
        .agg(bool_or("known").alias("is_suspect"))
    )

    suspects = texts.join(
        materialize_join_keys(scanned.filter("is_suspect").select("key")), "key"
    ).select("key", _words())
    covered = sequence("start", col("start") + col("width") - 1)
    return scanned, (
        suspects.select(
            "key", inline(concat(*[_fingerprint_runs(width, gram) for width in widths]))
        )
        .join(known, "fingerprint")
        .select(
            "key",
            "fingerprint",
            "width",
            "first",
            posexplode(_window_passages()).alias("offset", "passage"),
        )
        .withColumn("start", col("first") + col("offset"))
        .join(windows, ["fingerprint", "passage"])
        .groupBy("key")
        .agg(
            _sorted_union(covered).alias("places"),
            _sorted_union(col("item_ids")).alias("item_ids"),
        )
    )


def _build_benchmark_windows(
    items: DataFrame, widths: list[int], gram: int
) -> DataFrame:
    """Every distinct window of the items: its ``fingerprint``, ``passage`` and ``item_ids``."""
    fingerprints = coalesce(
        *[
            when(col("width") == width, _window_fingerprints(width, gram))
            for width in widths
        ]
    )
    return (
        items.filter(col("width") > 0)
        .withColumns({"fingerprint": fingerprints, "passage": _window_passages()})
        .select("item_id", inline(arrays_zip("fingerprint", "passage")))
        .groupBy("fingerprint", "passage")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _window_fingerprints(width: int, gram: int) -> Column:
    """The fingerprint of every window of ``width`` of the ``words``."""
    words, gram = col("words"), min(gram, width)
    hashes = (
        _sliding_reduce(words, gram, xxhash64)
        if gram > 1
        else transform(words, lambda word: xxhash64(word))
    )
    return when(
        size(words) >= width, _sliding_reduce(hashes, width - gram + 1, least)
    ).otherwise(array())


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Every ``width`` consecutive ``values`` combined, from halves that may overlap. There must be that many."""

    def with_neighbour(distance: int, spans: Column) -> Column:
        left, right = (
            F.slice(spans, start, size(spans) - distance) for start in (1, 1 + distance)
        )
        return zip_with(left, right, lambda one, other: combine(one, other))

    covered = 1
    while covered < width:
        distance = min(covered, width - covered)
        values = let(values, partial(with_neighbour, distance))
        covered = covered + distance
    return values


def _fingerprint_runs(width: int, gram: int) -> Column:
    """The runs of consecutive windows that have one ``fingerprint``: where the ``first`` starts, and all ``words``."""

    def runs(fingerprints: Column) -> Column:
        def run(first: Column, following: Column) -> Column:
            length = coalesce(following, size(fingerprints)) - first + width - 1
            return struct(
                get(fingerprints, first).alias("fingerprint"),
                lit(width).alias("width"),
                first.alias("first"),
                F.slice("words", first + 1, length).alias("words"),
            )

        changes = transform(
            fingerprints,
            lambda own, at: when(~own.eqNullSafe(get(fingerprints, at - 1)), at),
        )
        firsts = F.filter(changes, lambda start: start.isNotNull())
        return let(
            firsts,
            lambda starts: transform(
                starts, lambda start, at: run(start, get(starts, at + 1))
            ),
        )

    return let(_window_fingerprints(width, gram), runs)


def _window_passages() -> Column:
    """The text of every window of ``width`` of the ``words``."""
    starts = sequence(lit(1), size("words") - col("width") + 1)
    return transform(
        starts, lambda start: concat_ws(" ", F.slice("words", start, col("width")))
    )


def _consecutive_ranges(places: Column) -> Column:
    """The ``start`` and ``end`` of each stretch of consecutive numbers in a sorted array."""
    firsts = F.filter(
        places, lambda place, at: ~get(places, at - 1).eqNullSafe(place - 1)
    )
    lasts = F.filter(
        places, lambda place, at: ~get(places, at + 1).eqNullSafe(place + 1)
    )
    return zip_with(
        firsts,
        lasts,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def _key(documents: DataFrame) -> Column:
    return struct(
        documents["doc_id"],
        xxhash64(null_to_empty(documents["text"])).alias("text_hash"),
    )


def _words() -> Column:
    return regexp_extract_all(ascii_lower(null_to_empty("text")), lit(_WORD), 0).alias(
        "words"
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))
