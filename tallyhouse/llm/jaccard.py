"""An exact self-join of documents on the Jaccard similarity of their word shingles.

All matches between distinct shingle sets are found by the signature trees in ``signature_tree``. Spark
partitions the sets into trees using the following steps, none of which introduces false negatives:

1. Exact deduplication: documents with identical sets are represented by their smallest id.
2. Pruning: a set is dropped if too many of its shingles occur in no other set.
3. Prefix filtering: with shingles sorted from rare to common, similar sets share one of their first few. Each
   set is assigned to the blocks (``neighbourhood``) of those shingles, so boilerplate does not group documents.
4. Tiling: blocks are split into size-bounded tiles, and a task traverses the trees of two tiles.

Sets are built by ``words.build_shingle_sets``, which represents shingles as 64-bit hashes. A document with no
words, or with a null text or id, matches nothing. Rows that share an id are treated as one document, which
matches anything that one of their texts matches. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches, sanitize_text
from tallyhouse.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.signature_tree import find_similar_sets
from tallyhouse.llm.words import build_shingle_sets
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize_and_clean_up, materialize, releasing_shuffles

# Pruning uses a prefix of each set's lowest hashes: as many as a similar set may lack, plus one per this many
# shingles. Without that margin, a single phrase shared by chance would let the set pass the filter.
_SHINGLES_PER_MARGIN = 16

# Per-set overhead, in shingles, added when sizing tiles. It bounds the number of sets and pairs per tile.
_ROOM_PER_SET = 256

_PAIR_SCHEMA = "doc_id long, other_id long, similarity double"


@dataclass(frozen=True)
class JaccardJoin:
    """Finds near-duplicate documents by exact Jaccard similarity.

    Attributes:
        shingle_words: number of words per shingle.
        threshold: minimum similarity for a match, in (0, 1]. The comparison uses exact arithmetic.
        tile_shingles: approximate number of shingles per tile. Does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component."""

        def label_components(
            doc_stats: DataFrame, sets: DataFrame, members: DataFrame
        ) -> DataFrame:
            exact_duplicates = doc_stats.where("doc_id > original").select(
                "doc_id", "original"
            )
            roots = self._connect(sets, members, exact_duplicates).toDF(
                "doc_id", "root"
            )
            labelled = doc_stats.join(roots, "doc_id", "left")
            return labelled.selectExpr(
                "doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"
            )

        return self._run(docs, label_components)

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return matching pairs as ``doc_id``, a smaller ``other_id`` and their ``similarity``.

        An exact duplicate is paired only with the smallest id that has the same set. All matches between distinct
        sets are listed, so use ``components`` instead if large clusters of near duplicates are expected.
        """

        def build_pairs(
            doc_stats: DataFrame, sets: DataFrame, members: DataFrame
        ) -> DataFrame:
            exact_duplicates = doc_stats.selectExpr(
                "doc_id", "original AS other_id", "1D AS similarity"
            )
            assignments = self._meetings(members.withColumn("is_open", F.lit(True)))
            matches = self._traverse(sets, assignments, _to_pair_table, _PAIR_SCHEMA)
            return exact_duplicates.union(matches).where("doc_id > other_id").distinct()

        return self._run(docs, build_pairs)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the first row of each component, ordered by id and then text, plus all rows with a null id."""
        duplicate_ids = (
            self.components(docs).where("doc_id > component_id").select("doc_id")
        )
        rows = docs.where("doc_id IS NOT NULL").select(
            "doc_id", F.struct("*").alias("row")
        )
        row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
        deduped = (
            rows.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti")
            .withColumn("turn", row_num)
            .where("turn = 1")
        )
        return deduped.select("row.*").union(docs.where("doc_id IS NULL"))

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _least_overlap(self, size_col: str) -> str:
        """Return a SQL expression for the minimum number of shingles a set must share with a similar set."""
        numerator, denominator = self._ratio.as_integer_ratio()
        return f"(({size_col} * {numerator} + {denominator - 1}) DIV {denominator})"

    def _run(
        self,
        docs: DataFrame,
        finalize: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        texts = docs.select(F.col("doc_id").cast("long"), "text")

        def build_result() -> DataFrame:
            doc_stats = materialize_and_clean_up(lambda: self._screen(texts))
            sets = materialize(
                self._sets(texts, doc_stats.where("may_link AND doc_id = original"))
            )
            return finalize(doc_stats, sets, materialize(self._neighbourhoods(sets)))

        with releasing_shuffles(docs.sparkSession):
            return materialize_and_clean_up(build_result)

    def _screen(self, texts: DataFrame) -> DataFrame:
        """Return each row's ``n_shingles``, its set's canonical id (``original``) and a candidate flag (``may_link``)."""
        sketch_type = "struct<n_shingles: long, digest: binary, lowest: array<long>>"
        sketch = map_batches(sanitize_text("text"), lambda: self._sketch, sketch_type)
        sketches = materialize(
            texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
        )
        by_set = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
            "digest"
        )

        prefixes = by_set.agg(
            F.min("doc_id").alias("original"), F.first("lowest").alias("lowest")
        )
        by_shingle = prefixes.select(
            "original", F.explode("lowest").alias("shingle")
        ).groupBy("shingle")
        singletons = by_shingle.agg(
            F.count("*").alias("n_sets"), F.min("original").alias("original")
        ).where("n_sets = 1")
        n_singletons = singletons.groupBy("original").agg(
            F.count("*").alias("n_private")
        )

        rows = sketches.selectExpr(
            "doc_id", "n_shingles", "digest", "size(lowest) AS n_lowest"
        )
        rows = lookup_join(
            lookup_join(
                rows, by_set.agg(F.min("doc_id").alias("original")), ["digest"]
            ),
            n_singletons,
            ["original"],
        )
        # The prefixes of two similar sets overlap by at least the smaller set's margin.
        margin = f"{self._least_overlap('n_shingles')} DIV {_SHINGLES_PER_MARGIN}"
        candidate_expr = f"n_lowest - coalesce(n_private, 0) > {margin} AS may_link"
        return rows.selectExpr("doc_id", "n_shingles", "original", candidate_expr)

    def _sketch(self, texts: pa.Array) -> pa.StructArray:
        sets = self._shingles(texts)
        numerator, denominator = self._ratio.as_integer_ratio()
        sizes = sets.lengths
        prefixes = sets.heads(
            sizes * (denominator - numerator) // denominator
            + sizes // _SHINGLES_PER_MARGIN
            + 1
        )
        digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
        return pa.StructArray.from_arrays(
            [sizes, digests, prefixes.to_arrow()], ["n_shingles", "digest", "lowest"]
        )

    def _shingles(self, texts: pa.Array) -> RaggedArray:
        sets = build_shingle_sets(texts, self.shingle_words)
        return sets.with_values(sets.values.view(np.int64))

    def _sets(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        shingles = map_batches(
            sanitize_text("text"),
            lambda: lambda batch: self._shingles(batch).to_arrow(),
            "array<long>",
        )
        candidate_texts = texts.join(
            candidates.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi"
        )
        sets = candidate_texts.select("doc_id", shingles.alias("shingles"))
        return sets.selectExpr(
            "*",
            "bigint(size(shingles)) AS size",
            "monotonically_increasing_id() AS set_id",
        )

    def _neighbourhoods(self, sets: DataFrame) -> DataFrame:
        """Return one row per set and block. The blocking key is the smallest id of any set containing a given rare shingle.

        Near duplicates share hundreds of rare shingles, but only a few blocking keys.
        """
        postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("n_sets"), F.min("set_id").alias("neighbourhood")
        )
        shared_postings = lookup_join(
            postings,
            shingle_stats.where("n_sets > 1").hint("shuffle_hash"),
            ["shingle"],
            "inner",
        )
        counts = shared_postings.groupBy("set_id", "n_sets", "neighbourhood").count()
        frequency_window = Window.partitionBy("set_id").orderBy(
            F.desc("n_sets"), "neighbourhood"
        )
        running_counts = counts.withColumn(
            "reach", F.sum("count").over(frequency_window)
        ).groupBy("set_id", "neighbourhood")
        members = running_counts.agg(F.max("reach").alias("reach")).join(
            sets.drop("shingles"), "set_id"
        )
        return members.where(f"reach >= {self._least_overlap('size')}")

    def _connect(
        self, sets: DataFrame, members: DataFrame, exact_duplicates: DataFrame
    ) -> DataFrame:
        """Find connected components without comparing all pairs in a large cluster of near duplicates.

        The first pass searches each tile independently, together with the block's representative set (``typical``).
        Only sets left outside the representative's component are then compared against all other tiles.
        """
        block_stats = members.groupBy("neighbourhood").agg(
            F.count("*").alias("n_members"),
            self._n_tiles(F.lit(True)).alias("n_tiles"),
            F.expr(
                "max_by(struct(set_id, doc_id), struct(reach / size, set_id)) AS typical"
            ),
        )
        block_stats = materialize(block_stats.where("n_members > 1"))
        assignments = lookup_join(
            members, block_stats, ["neighbourhood"], "inner"
        ).where("set_id != typical.set_id")
        assignments = assignments.selectExpr(
            "neighbourhood", "set_id", "pmod(xxhash64(set_id), n_tiles) AS tile"
        ).union(
            block_stats.selectExpr(
                "neighbourhood", "typical.set_id", "explode(sequence(0L, n_tiles - 1))"
            )
        )
        edges = self._traverse(
            sets,
            assignments.withColumn("other_tile", F.col("tile")),
            _to_star_edges,
            EDGE_SCHEMA,
        )
        roots = connected_components(exact_duplicates.union(edges))

        large_blocks = block_stats.where("n_tiles > 1")
        if large_blocks.isEmpty():
            return roots
        representative_roots = _with_root(
            large_blocks.select("neighbourhood", "typical.doc_id"), roots, "settled"
        ).drop("doc_id")
        candidates = _with_root(
            lookup_join(members, representative_roots, ["neighbourhood"], "inner"),
            roots,
            "own",
        )
        candidates = materialize(
            candidates.withColumn("is_open", F.col("own") != F.col("settled"))
        )
        return connected_components(
            roots.union(
                self._traverse(
                    sets, self._meetings(candidates), _to_star_edges, EDGE_SCHEMA
                )
            )
        )

    def _meetings(self, members: DataFrame) -> DataFrame:
        """Assign members to tile pairs so that each ``is_open`` member is compared with all others in its block."""
        is_open = F.col("is_open")
        block_stats = members.groupBy("neighbourhood").agg(
            F.count("*").alias("n_members"),
            self._n_tiles(is_open).alias("n_open"),
            self._n_tiles(~is_open).alias("n_closed"),
        )
        return lookup_join(
            members,
            block_stats.where("n_members > 1 AND n_open > 0"),
            ["neighbourhood"],
            "inner",
        ).selectExpr(
            "neighbourhood",
            "set_id",
            "if(is_open, 0, n_open) + pmod(xxhash64(set_id), if(is_open, n_open, n_closed)) AS tile",
            "explode(sequence(0L, n_open + if(is_open, n_closed, 0) - 1)) AS other_tile",
        )

    def _n_tiles(self, condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("size") + _ROOM_PER_SET).otherwise(0))
            / self.tile_shingles
        )

    def _traverse(
        self,
        sets: DataFrame,
        assignments: DataFrame,
        to_table: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Find the matches in each assigned tile pair and pass their ids and similarities to ``to_table``."""

        def find_matches(rows: pa.Table) -> pa.Table:
            shingles = RaggedArray.from_arrow(rows["shingles"].combine_chunks())
            ids = rows["doc_id"].to_numpy()
            left, right, overlaps = find_similar_sets(
                shingles, rows["is_left"].to_numpy(), self._ratio
            )
            union_sizes = shingles.lengths[left] + shingles.lengths[right] - overlaps
            return to_table(ids[left], ids[right], overlaps / union_sizes)

        tiled_sets = sets.join(assignments.hint("shuffle_hash"), "set_id").selectExpr(
            "neighbourhood",
            "least(tile, other_tile) AS left_tile",
            "greatest(tile, other_tile) AS right_tile",
            "tile <= other_tile AS is_left",
            "doc_id",
            "shingles",
        )
        return tiled_sets.groupBy(
            "neighbourhood", "left_tile", "right_tile"
        ).applyInArrow(find_matches, schema)


def _with_root(df: DataFrame, roots: DataFrame, root_col: str) -> DataFrame:
    return df.join(roots.toDF("doc_id", root_col), "doc_id", "left").withColumn(
        root_col, F.coalesce(root_col, "doc_id")
    )


def _to_star_edges(
    first: np.ndarray, second: np.ndarray, _similarities: np.ndarray
) -> pa.Table:
    return build_star_edges(first, second)


def _to_pair_table(
    first: np.ndarray, second: np.ndarray, similarities: np.ndarray
) -> pa.Table:
    ids = {"doc_id": np.maximum(first, second), "other_id": np.minimum(first, second)}
    return pa.table({**ids, "similarity": similarities})
