"""Mixing sources to target weights by capped water-filling, in built-in functions only.

Sources share a budget of words by weight, but none is read more than a set number of epochs. What a
source cannot supply goes to the others, again by weight. Every document is then repeated for the whole
epochs of its source, and a seeded draw picks the documents of the last, partial one.

The draw is among lots, into which a source's documents are hashed. A source of any size is thereby a short
list, and joining the outcome back to the documents is spread over as many keys as it has lots.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from firmtrace.llm.corpus import null_to_empty
from firmtrace.llm.shuffles import stored
from firmtrace.operators.timeline import with_global_row_number


def word_count(text: Column | str) -> Column:
    """The number of stretches between ASCII white space; 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


@dataclass(frozen=True)
class MixtureSpec:
    """A recipe for ``volume`` times the words of a corpus, with at most ``max_epochs`` of any ``source``.

    ``weights`` maps sources to weights, with 0 for the others. A sequence is instead dealt out repeatedly
    over the sources in code point order, null last. If the weighted sources cannot fill the volume, each
    gives its ``max_epochs``. A source's words miss its target by about the size of one of its small ``lots``.

    Documents are taken whole. A null source is a source of its own, and a null text has no words; a source
    without any words gives nothing. Repeated rows each count, and rows that share an id, or have none, are
    drawn together. An empty table gives an empty result. Other columns are ignored, whatever they are called.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0
    lots: int = 1_024

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and no weight, volume or number of epochs may be negative"
            )

    def plan(self, documents: DataFrame) -> DataFrame:
        """Per row: ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken``, ``repeats`` and ``source``."""
        sizes = stored(self._sizes(documents))
        taken = (col("size") * col("repeats")).alias("taken")
        return self._with_repeats(sizes, sizes).select(
            "doc_id", "size", "source_size", "target", taken, "repeats", "source"
        )

    def apply(self, documents: DataFrame, epoch_column: str = "epoch") -> DataFrame:
        """Each document as often as planned, numbered from 1 in ``epoch_column``, which replaces any such."""
        rows = documents.select(struct("*").alias("row"), "source", self._lot())
        chosen = self._with_repeats(rows, self._sizes(documents)).filter(
            col("repeats") > 0
        )
        repeated = chosen.select(
            "row", explode(sequence(lit(1), "repeats")).alias("epoch")
        )
        return repeated.select(
            col("row").withField(epoch_column, col("epoch")).alias("row")
        ).select("row.*")

    def _lot(self) -> Column:
        return pmod(xxhash64(lit(self.seed), "doc_id"), lit(self.lots)).alias("lot")

    def _sizes(self, documents: DataFrame) -> DataFrame:
        return documents.select(
            "doc_id", "source", self._lot(), word_count("text").alias("size")
        )

    def _with_repeats(self, rows: DataFrame, sizes: DataFrame) -> DataFrame:
        lots = stored(sizes.groupBy("source", "lot").agg(F.sum("size").alias("size")))
        sources = stored(lots.groupBy("source").agg(F.sum("size").alias("source_size")))
        drawn = stored(self._draw(lots, self._fill(stored(self._weigh(sources)))))
        same_lot = rows["source"].eqNullSafe(drawn["source"]) & (
            rows["lot"] == drawn["lot"]
        )
        return rows.join(drawn, same_lot).select(
            rows["*"], "source_size", "target", "repeats"
        )

    def _weigh(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            named = [
                when(col("source").eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            ]
            return sources.withColumn("weight", coalesce(*named, lit(0.0)))
        ordered = sources.withColumn("unnamed", isnull("source"))
        numbered = with_global_row_number(
            ordered, sources.count(), ["unnamed", "source"], "number", after=-1
        )
        turn = (col("number") % len(self.weights)).cast("int")
        return numbered.withColumn(
            "weight", get(lit([float(weight) for weight in self.weights]), turn)
        )

    def _fill(self, sources: DataFrame) -> DataFrame:
        """Each source's ``target``. The words per unit of weight are raised until no further source overflows."""
        capacity = col("source_size") * float(self.max_epochs)
        weight = col("weight")
        level, full_before = 0.0, -1
        while True:
            is_full = weight * level >= capacity
            full, unplaced, open_weight = sources.agg(
                count_if(is_full),
                F.sum("source_size") * float(self.volume)
                - F.sum(when(is_full, capacity).otherwise(0.0)),
                F.sum(when(~is_full, weight)),
            ).first()
            if full <= full_before or not open_weight:
                return sources.select(
                    "source",
                    "source_size",
                    least(capacity, weight * level).alias("target"),
                )
            level, full_before = unplaced / open_weight, full

    def _draw(self, lots: DataFrame, targets: DataFrame) -> DataFrame:
        """The ``repeats`` of every lot."""
        luck = pmod(xxhash64(lit(self.seed), "source", "lot"), lit(1 << 53)) / (1 << 53)
        largest_first = sort_array(
            collect_list(struct("size", luck.alias("luck"), "lot")), asc=False
        )
        listed = lots.groupBy(col("source").alias("listed")).agg(
            largest_first.alias("lots")
        )
        sources = targets.join(listed, col("source").eqNullSafe(col("listed")))

        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        picks = _sample_to_budget(
            col("lots"), col("target") - epochs * col("source_size"), col("source_size")
        )
        drawn = sources.select(*targets.columns, epochs.alias("epochs"), inline(picks))
        repeats = col("epochs") + col("picked").cast("long")
        return drawn.select(*targets.columns, "lot", repeats.alias("repeats"))


def _sample_to_budget(lots: Column, wanted: Column, available: Column) -> Column:
    """Whether each lot is ``picked``, so that the picked sizes add up to nearly ``wanted``.

    A lot's chance is the share of the remaining words that is still wanted. Chance gives way where picking
    it would overshoot, or the lots after it could not make up for leaving it.
    """

    def step(state: Column, lot: Column) -> Column:
        after = state["available"] - lot["size"]
        excess = greatest(lot["size"] - state["wanted"], lit(0.0))
        shortfall = greatest(state["wanted"] - after, lit(0.0))
        lucky = lot["luck"] * state["available"] < state["wanted"]
        picked = when(excess == shortfall, lucky).otherwise(excess < shortfall)
        return struct(
            (state["wanted"] - when(picked, lot["size"]).otherwise(0)).alias("wanted"),
            after.alias("available"),
            concat(
                state["picks"],
                array(struct(lot["lot"].alias("lot"), picked.alias("picked"))),
            ).alias("picks"),
        )

    no_picks = array().cast("array<struct<lot: long, picked: boolean>>")
    start = struct(
        wanted.alias("wanted"), available.alias("available"), no_picks.alias("picks")
    )
    return aggregate(lots, start, step)["picks"]
