"""Group near-duplicate documents with a chosen-path set similarity join on MinHash tokens.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Assign the distinct sets to nodes in many independent chosen-path trees.
3. Compare all pairs within each small node. A bitmap filter prunes most pairs with no false negatives, and the
   rest are verified on the full sets. Nodes with many sets that are not yet connected are split further.

Only connected components are needed, so sets that are already connected are never compared. Each set starts with
its best candidate, and its candidate limit grows in later passes until it has no unchecked candidate in another
component. A large cluster of near duplicates therefore costs about one edge per document instead of all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.chosen_path import ForestConfig, plan_forest
from tillhouse.llm.frames import hash_partition_id, staged, wrap_in_struct
from tillhouse.llm.links import connected_components
from tillhouse.llm.shingles import (
    SKETCH_SCHEMA,
    shingle_set,
    jaccard_upper_bounds,
    compute_sketches,
)
from tillhouse.llm.tasks import (
    split_batches_by_text_size,
    configure_worker_pythonpath,
    iter_sorted_groups,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.key_filter import bloom_semi_join, bloom_anti_join
from tillhouse.sources.schemas import create_empty_df
from tillhouse.sources.scratch import Scratch, materialize

_CHUNK_BYTES = 2 << 20
_QUOTA_GROWTH_FACTOR = 32
_CANDIDATES_PER_BATCH = 20_000
_CANDIDATE_SCHEMA = "doc_id bigint, partner bigint, ceiling double, has_more boolean"


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    recall: float = 0.999,
    leaf_size: int = 1024,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each ``doc_id``.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``, interpreted as
    an exact decimal. There are no false positives, and each match is found with probability at least ``recall``.
    ``leaf_size`` is the number of sets that are compared exhaustively.

    A text that is null or has no words has no shingles and forms its own component. Texts are never truncated.
    Rows with a null id are dropped, and duplicate ids keep the text with the smallest hash. Empty input returns an
    empty result. Other columns are ignored.
    """
    if (
        shingle_words < 1
        or leaf_size < 1
        or not 0 < threshold <= 1
        or not 0 < recall < 1
    ):
        raise ValueError(
            "shingle_words and leaf_size must be positive, threshold in (0, 1] and recall in (0, 1)"
        )
    spark = documents.sparkSession
    configure_worker_pythonpath(spark)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash")
    )
    with staged(spark) as scratch:
        sketches = scratch.store(
            _deduplicate_by_id(_build_sketches(texts, shingle_words))
        )
        aggs = [
            F.first(name).alias(name) for name in ("n_shingles", "tokens", "bitmap")
        ]
        distinct = (
            sketches.where("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("doc_id"), *aggs)
        )
        sets = scratch.store(distinct)
        forest = plan_forest(sets.count(), threshold, recall, leaf_size)
        labels = _NearDuplicateSearch(
            scratch, sets, forest, shingle_words, leaf_size
        ).labels(texts)

        groups = sets.join(labels, "doc_id", "left").select(
            "fingerprint", F.coalesce("label", "doc_id").alias("label")
        )
        labelled = lookup(
            sketches.select("doc_id", "n_shingles", "fingerprint"),
            groups,
            ["fingerprint"],
        )
        result = labelled.select(
            "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")
        )
        return materialize(
            result.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row per near-duplicate group, the one with the smallest id, plus all rows with a null id."""
    groups = near_duplicate_groups(documents, shingle_words, threshold)
    return drop_ids_and_deduplicate(
        documents, groups.where(~F.col("kept")).select("doc_id")
    )


def drop_ids_and_deduplicate(documents: DataFrame, ids_to_drop: DataFrame) -> DataFrame:
    """Remove ``ids_to_drop`` and deduplicate by id, keeping the smallest text hash. Rows with a null id are kept.

    Only rows with duplicate ids are shuffled, as long as the ids are small enough to broadcast.
    """
    wrapped = wrap_in_struct(
        documents, [], doc_id=F.col("doc_id").cast("bigint")
    ).where(F.isnotnull("doc_id"))
    duplicate_ids = materialize(
        wrapped.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if not duplicate_ids.isEmpty():
        candidates = bloom_semi_join(wrapped, duplicate_ids).withColumn(
            "text_hash", F.xxhash64("row.text")
        )
        wrapped = bloom_anti_join(wrapped, duplicate_ids).unionByName(
            _deduplicate_by_id(candidates)
        )
    deduplicated = wrapped.join(materialize(ids_to_drop), "doc_id", "anti").select(
        "row.*"
    )
    return deduplicated.union(documents.where(F.isnull("doc_id")))


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("text_hash"))
    return (
        df.where(F.isnotnull("doc_id"))
        .withColumn("place", row_num)
        .where("place = 1")
        .drop("place", "text_hash")
    )


def _build_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _CHUNK_BYTES):
            key_columns = {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"]}
            yield pa.record_batch(
                key_columns | compute_sketches(batch["text"], shingle_words)
            )

    return texts.mapInArrow(
        sketch_texts, f"doc_id bigint, text_hash bigint, {SKETCH_SCHEMA}"
    )


@dataclass(frozen=True, eq=False)
class _NearDuplicateSearch:
    """Iterative near-duplicate search over the chosen-path trees.

    The state between passes is a node membership table: ``node``, ``doc_id`` and its ``label``, the node's
    ``size``, its most frequent label (``major``), and the number of members with any other label (``outsiders``).
    """

    scratch: Scratch
    sets: DataFrame
    forest: ForestConfig
    shingle_words: int
    leaf_size: int

    def labels(self, all_texts: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and component ``label`` of each set with at least one match."""
        store = self.scratch.store
        is_oversized = F.col("outsiders") > self.leaf_size
        members = store(self._first_members())
        texts = store(bloom_semi_join(all_texts, members.select("doc_id")))
        labels = create_empty_df(self.sets.sparkSession, "doc_id bigint, label bigint")
        depth, max_candidates = 1, 1
        while not members.isEmpty():
            is_deferred = is_oversized & F.lit(depth < self.forest.steps)
            pairs = store(
                self._proposals(self._tiles(members, is_deferred), max_candidates)
            )
            labels = store(
                connected_components(store(labels.union(self._confirmed(pairs, texts))))
            )
            pending = pairs.where("has_more AND place = 1").select("doc_id", "has_more")
            if pending.isEmpty() and members.where(is_deferred).isEmpty():
                break
            search_state = store(_merge_search_state(labels, pending))
            members = store(
                self._open_members(
                    members.withColumn("open", is_deferred), search_state
                )
            )
            if depth < self.forest.steps and not members.where(is_oversized).isEmpty():
                children = self.forest.grow(members.where(is_oversized), self.sets)
                child_members = self._open_members(
                    children.withColumn("open", F.lit(True)), search_state
                )
                members = store(members.where(~is_oversized).unionByName(child_members))
                depth += 1
            max_candidates *= _QUOTA_GROWTH_FACTOR
        return labels

    def _first_members(self) -> DataFrame:
        """Return the initial members of nodes with multiple sets, deduplicating identical small nodes across trees."""
        members = self.forest.plant(self.sets)
        nodes = members.groupBy("node").agg(
            F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("content")
        )
        dedup_key = F.when(F.col("size") <= self.leaf_size, F.col("content")).otherwise(
            F.col("node")
        )
        deduped = (
            nodes.where("size > 1")
            .groupBy(dedup_key.alias("identity"), "size")
            .agg(F.min("node").alias("node"))
        )
        deduped = self.scratch.store(deduped.drop("identity"))
        initial_state = {
            "label": F.col("doc_id"),
            "major": F.lit(None).cast("bigint"),
            "outsiders": F.col("size"),
        }
        return (
            bloom_semi_join(members, deduped.select("node"))
            .join(deduped, "node")
            .withColumns(initial_state)
        )

    def _open_members(self, members: DataFrame, search_state: DataFrame) -> DataFrame:
        """Return the members of nodes that span multiple components and have an ``open`` or pending member.

        A near duplicate appears in almost every tree, so the membership table is joined once and materialized.
        """
        label = F.coalesce("label", "doc_id").alias("label")
        is_open = (F.col("open") | F.isnotnull("has_more")).alias("open")
        labelled = members.select("node", "doc_id", "open").join(
            search_state, "doc_id", "left"
        )
        labelled = self.scratch.store(labelled.select("node", "doc_id", is_open, label))
        groups = labelled.groupBy("node", "label").agg(
            F.count("*").alias("sets"), F.bool_or("open").alias("open")
        )
        nodes = groups.groupBy("node").agg(
            F.sum("sets").alias("size"),
            F.max(F.struct("sets", "label"))["label"].alias("major"),
            (F.sum("sets") - F.max("sets")).alias("outsiders"),
            F.bool_or("open").alias("open"),
        )
        # Spark splits a skewed node in this join only if the other side is a table rather than an aggregate.
        nodes = self.scratch.store(nodes.where("open AND outsiders > 0").drop("open"))
        return labelled.drop("open").join(nodes, "node")

    def _tiles(self, members: DataFrame, is_deferred: Column) -> DataFrame:
        """Assign members to tiles of at most about ``2 * leaf_size`` sets. A small node is a single tile.

        A larger node becomes a grid that pairs each partition of its ``outsiders`` with each partition of all its
        members. Deferred nodes are revisited in a later pass, so their sets are only compared within a partition.
        """
        n_cols = F.ceil(F.col("size") / self.leaf_size)
        n_rows = F.when(is_deferred, 1).otherwise(
            F.ceil(F.col("outsiders") / self.leaf_size)
        )
        col_id = hash_partition_id(n_cols, "node", "doc_id")
        row_id = hash_partition_id(n_rows, "node", "doc_id")
        col_tiles = F.transform(
            F.sequence(F.lit(0), n_rows - 1),
            lambda row: F.xxhash64("node", col_id, row),
        )
        row_tiles = F.transform(
            F.sequence(F.lit(0), n_cols - 1),
            lambda col: F.xxhash64("node", col, row_id),
        )
        tiles = F.when(
            is_deferred | F.equal_null("label", "major"), col_tiles
        ).otherwise(F.array_union(col_tiles, row_tiles))
        bitmaps = bloom_semi_join(
            self.sets.select("doc_id", "n_shingles", "bitmap"), members.select("doc_id")
        )
        with_bitmaps = members.join(bitmaps, "doc_id")
        return with_bitmaps.select(
            F.explode(tiles).alias("tile"), "doc_id", "label", "n_shingles", "bitmap"
        )

    def _proposals(self, tiles: DataFrame, max_candidates: int) -> DataFrame:
        """Return each set's top ``max_candidates`` candidate pairs, with ``has_more`` set if others remain."""
        threshold = self.forest.threshold

        def generate_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, buffer_size = [], 0
            for tile in iter_sorted_groups(batches, "tile"):
                buffer.append(
                    _select_candidate_pairs(
                        pa.concat_batches(tile), threshold, max_candidates
                    )
                )
                buffer_size += 1 + len(buffer[-1])
                if buffer_size >= _CANDIDATES_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, buffer_size = [], 0
            if buffer:
                yield pa.concat_batches(buffer)

        sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
            "tile", "n_shingles", "doc_id"
        )
        candidates = sorted_tiles.mapInArrow(generate_candidates, _CANDIDATE_SCHEMA)
        pairs = candidates.groupBy("doc_id", "partner", "ceiling").agg(
            F.bool_or("has_more").alias("has_more")
        )
        doc_window = Window.partitionBy("doc_id")
        has_more = F.bool_or("has_more").over(doc_window) | (
            F.count("*").over(doc_window) > max_candidates
        )
        rank = F.row_number().over(doc_window.orderBy(F.desc("ceiling"), "partner"))
        return pairs.withColumns({"has_more": has_more, "place": rank}).where(
            F.col("place") <= max_candidates
        )

    def _confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity, computed on unhashed shingles, meets the threshold."""
        threshold = Fraction(str(self.forest.threshold))
        width = self.shingle_words

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            get_shingles = lru_cache(maxsize=2)(partial(shingle_set, width=width))

            def is_match(text: pa.Scalar, partner_text: pa.Scalar) -> bool:
                left = get_shingles(text.as_py())
                right = get_shingles(partner_text.as_py())
                overlap = len(left & right)
                return overlap >= threshold * (len(left) + len(right) - overlap)

            for batch in batches:
                match_mask = pa.array(
                    map(is_match, batch["text"], batch["partner_text"]), pa.bool_()
                )
                yield batch.select(["doc_id", "partner"]).filter(match_mask)

        return join_pair_texts(pairs, texts).mapInArrow(
            verify_pairs, "doc_id bigint, partner bigint"
        )


def _merge_search_state(labels: DataFrame, pending: DataFrame) -> DataFrame:
    """Merge ``label`` and ``has_more`` into one row per set that has either, with null for a missing value."""
    combined = labels.unionByName(pending, allowMissingColumns=True)
    return combined.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.bool_or("has_more").alias("has_more")
    )


def join_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each (``doc_id``, ``partner``) pair to its ``text`` and ``partner_text``, both as binary.

    Near duplicates of a document tend to all select it as their partner, so skewed partner keys are salted.
    """
    paired_ids = pairs.select(F.explode(F.array("doc_id", "partner")).alias("doc_id"))
    texts = _deduplicate_by_id(bloom_semi_join(texts, paired_ids)).select(
        "doc_id", F.col("text").cast("binary")
    )
    pairs_with_text = pairs.select("doc_id", "partner").join(texts, "doc_id")
    return lookup(
        pairs_with_text,
        texts.toDF("partner", "partner_text"),
        ["partner"],
        estimate_from=pairs,
    )


def _select_candidate_pairs(
    tile: pa.RecordBatch, threshold: float, max_candidates: int
) -> pa.RecordBatch:
    """Select each set's top candidates in a tile. A pair is emitted only for the set with the greater label."""
    ids = tile["doc_id"].to_numpy()
    labels = tile["label"].to_numpy()
    upper_bounds = jaccard_upper_bounds(
        tile["n_shingles"].to_numpy(), tile["bitmap"].to_pylist(), threshold
    )
    upper_bounds[(upper_bounds < threshold) | (labels[:, None] <= labels)] = 0
    n_candidates = np.count_nonzero(upper_bounds, axis=1)
    active_idx = np.flatnonzero(n_candidates)
    top_idx = np.argsort(-upper_bounds[active_idx], axis=1, kind="stable")[
        :, :max_candidates
    ]
    rows, ranks = np.nonzero(
        np.arange(top_idx.shape[1]) < n_candidates[active_idx, None]
    )
    left_idx = active_idx[rows]
    right_idx = top_idx[rows, ranks]
    arrays = [
        ids[left_idx],
        ids[right_idx],
        upper_bounds[left_idx, right_idx],
        n_candidates[left_idx] > max_candidates,
    ]
    return pa.record_batch(arrays, ["doc_id", "partner", "ceiling", "has_more"])
