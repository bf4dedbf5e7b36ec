"""Near-duplicate text detection using MinHash LSH buckets and star-topology candidate pairs.

1. Rows with identical shingle sets are deduplicated into one node, so exact duplicates add no further cost.
2. Each band of a node's signature maps to a bucket. Within a bucket, each node is paired only with the bucket's
   centre, which gives at most one candidate pair per node and band regardless of bucket size.
3. Candidate pairs are verified on their full shingle sets, and verified edges are merged into connected components.
4. Two nodes in a bucket can be similar to each other but not to its centre. Buckets whose non-centre nodes still
   span multiple components are therefore resolved exactly, using the rarest shingles those components share.

Any two texts that share a bucket and meet the threshold end up in the same group, and every edge is verified exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtable.graph.components import find_roots
from flowtable.llm.columns import PassthroughColumns, named, row_key, sanitize_text
from flowtable.llm.minhash import MinHash
from flowtable.operators.joins import join_by_key, lookup_join
from flowtable.plans.sizing import repartition_small_input
from flowtable.plans.workspace import materialize, temporary_folder


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    threshold_percent: int = 80,
    doc_id: str = "doc_id",
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Group near-duplicates, returning one row per input row with ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if the Jaccard similarity of their shingle sets is at least ``threshold_percent``.
    ``component_id`` is the minimum id in the row's connected component, and rows with that id are marked ``kept``.
    Null or blank texts have no shingles and are never linked. Rows with a null id are linked as usual, but are
    kept only if every id in their group is null, in which case ``component_id`` is null. Texts are never truncated,
    duplicate rows each get a result, empty input returns no rows, and other columns are ignored.
    """
    passthrough = PassthroughColumns(keep)
    grouped = _assign_components(
        _prepare_keyed_rows(docs, passthrough, doc_id, text), minhash, threshold_percent
    )
    return passthrough.restore(
        grouped.withColumnRenamed("size", "n_shingles"),
        "n_shingles",
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    threshold_percent: int = 80,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, unchanged and deduplicated by id and text."""
    passthrough = PassthroughColumns(docs.columns)
    keyed = _prepare_keyed_rows(docs, passthrough, doc_id, text)
    duplicate_keys = (
        _assign_components(keyed.drop(*passthrough.aliases), minhash, threshold_percent)
        .filter("NOT kept")
        .select("row_key")
    )
    return passthrough.restore(
        keyed.dropDuplicates(["row_key"]).join(
            duplicate_keys.hint("merge"), "row_key", "left_anti"
        )
    )


def _prepare_keyed_rows(
    docs: DataFrame, passthrough: PassthroughColumns, doc_id: str, text: str
) -> DataFrame:
    return repartition_small_input(
        passthrough.select(
            docs,
            id=named(doc_id),
            text=sanitize_text(text),
            row_key=row_key(text, doc_id),
        )
    )


def _assign_components(
    df: DataFrame, minhash: MinHash, threshold_percent: int
) -> DataFrame:
    other_cols = [name for name in df.columns if name != "text"]
    sketches = df.withColumn("sketch", minhash.sketch("text")).select(
        *other_cols, "sketch.*"
    )
    sketches = materialize(sketches.withColumn("node", F.monotonically_increasing_id()))

    with temporary_folder(df.sparkSession, "near-duplicates") as folder:
        by_fingerprint = sketches.filter("size > 0").groupBy("fingerprint")
        nodes = materialize(
            by_fingerprint.agg(F.min("node").alias("node"), F.min("id").alias("id")),
            f"{folder}/nodes",
        )
        unique_sketches = sketches.join(
            nodes.select("node").hint("shuffle_hash"), "node"
        )
        nodes_with_roots = _with_roots(
            nodes,
            _find_components(df, unique_sketches, minhash, threshold_percent, folder),
        )
        min_ids = nodes_with_roots.groupBy("root").agg(F.min("id").alias("least_id"))
        labels = materialize(
            lookup_join(nodes_with_roots, min_ids, ["root"]).select(
                "fingerprint", "least_id"
            )
        )

    labelled = lookup_join(sketches.drop("buckets"), labels, ["fingerprint"])
    labelled = labelled.withColumn("component_id", F.coalesce("least_id", "id"))
    return labelled.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def _find_components(
    df: DataFrame,
    unique_sketches: DataFrame,
    minhash: MinHash,
    threshold_percent: int,
    folder: str,
) -> DataFrame:
    """Return the connected components of the distinct shingle sets as (node, root)."""
    members = materialize(_find_shared_buckets(unique_sketches), f"{folder}/members")
    star_edges = materialize(_build_star_edges(members), f"{folder}/stars")

    candidate_nodes = unique_sketches.join(
        members.select("node").distinct(), "node"
    ).select("row_key", "node", "size")
    texts = (
        df.select("row_key", "text")
        .dropDuplicates(["row_key"])
        .join(candidate_nodes.hint("merge"), "row_key")
    )
    shingle_sets = materialize(
        texts.select("node", "size", minhash.shingles("text").alias("shingles")),
        f"{folder}/sets",
    )

    verified_edges = _verify_candidate_pairs(
        star_edges.select("node", "other").distinct(), shingle_sets, threshold_percent
    )
    roots = find_roots(verified_edges, f"{folder}/by-stars")
    unresolved = materialize(
        _find_unresolved_nodes(star_edges, roots), f"{folder}/unsettled"
    )
    if unresolved.isEmpty():
        return roots
    shingle_sets = materialize(
        shingle_sets.join(unresolved, "node"), f"{folder}/unsettled-sets"
    )
    cross_edges = _verify_candidate_pairs(
        _find_cross_component_candidates(shingle_sets, threshold_percent, folder),
        shingle_sets.drop("root"),
        threshold_percent,
    )
    return find_roots(roots.union(cross_edges), f"{folder}/by-bridges")


def _find_shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return (bucket, node, crowd) for buckets with more than one node, where ``crowd`` is the bucket size."""
    members = unique_sketches.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    return lookup_join(members, bucket_sizes.hint("shuffle_hash"), ["bucket"], "inner")


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Return (bucket, node, other) edges from each node to its bucket's centre.

    The centre is the node whose buckets have the largest total size. Among edited copies, this is the original.
    """
    weighted = members.withColumn(
        "company", F.sum("crowd").over(Window.partitionBy("node"))
    )
    centres = weighted.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("other")
    )
    return lookup_join(members.drop("crowd"), centres, ["bucket"], "inner").filter(
        "node != other"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return the (node, other) pairs whose exact Jaccard similarity meets the threshold."""
    left = pairs.hint("shuffle_hash").join(shingle_sets, "node")
    right = shingle_sets.toDF("other", "other_size", "other_shingles").hint("merge")
    intersection_size = F.size(F.array_intersect("shingles", "other_shingles"))
    joined = lookup_join(left, right, ["other"], "inner", keys_from=pairs)
    return joined.filter(
        _meets_similarity_threshold(
            intersection_size, F.col("size") + F.col("other_size"), threshold_percent
        )
    ).select("node", "other")


def _find_unresolved_nodes(star_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return (node, root) for nodes that share a bucket with another component but have not been compared to it."""
    edges_with_roots = _with_roots(star_edges, roots)
    mixed_buckets = (
        edges_with_roots.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    return (
        lookup_join(
            edges_with_roots, mixed_buckets, ["bucket"], "inner", keys_from=star_edges
        )
        .select("node", "root")
        .distinct()
    )


def _find_cross_component_candidates(
    shingle_sets: DataFrame, threshold_percent: int, folder: str
) -> DataFrame:
    """Return the cross-component (node, other) pairs that pass prefix and positional filtering.

    Such a pair can only share shingles that occur in multiple components. These are ranked per node by descending
    frequency. If the last shingle two nodes share has ranks a and b, their overlap is at most min(a, b). This prunes
    texts that share only boilerplate before any pairs are generated.
    """
    shingles = shingle_sets.select(
        "node", "root", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), (F.min("root") != F.max("root")).alias("mixed")
    )
    shared_shingles = lookup_join(
        shingles,
        shingle_stats.filter("mixed").hint("shuffle_hash"),
        ["shingle"],
        "inner",
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("n"), "shingle"))
        .cast("long")
    )
    rare_shingles = shared_shingles.select(
        "shingle", "node", "root", "size", rank.alias("place")
    )
    rare_shingles = materialize(
        rare_shingles.filter(100 * F.col("place") >= threshold_percent * F.col("size")),
        f"{folder}/late-shingles",
    )

    by_root = rare_shingles.groupBy("shingle", "root").agg(
        F.count("*").alias("n"), F.min("size").alias("least_size")
    )
    summary = by_root.groupBy("shingle").agg(
        F.max(F.struct("n", "root"))["root"].alias("main_root"),
        F.min("least_size").alias("least_size"),
    )
    candidates = lookup_join(rare_shingles, summary, ["shingle"])
    candidates = candidates.filter(
        _meets_similarity_threshold(
            F.col("place"), F.col("size") + F.col("least_size"), threshold_percent
        )
    )
    candidates = materialize(candidates, f"{folder}/viable-shingles")

    # Exclude each shingle's largest component from one side of the join so its nodes are never paired together.
    minority_candidates = candidates.filter("root != main_root").select(
        "shingle", "node", "root", "size", "place"
    )
    minority_candidates = minority_candidates.toDF(
        "shingle", "other", "other_root", "other_size", "other_place"
    )
    pairs = join_by_key(candidates, minority_candidates, ["shingle"]).filter(
        "root = main_root OR root < other_root"
    )
    pairs = pairs.filter(
        _meets_similarity_threshold(
            F.least("place", "other_place"),
            F.col("size") + F.col("other_size"),
            threshold_percent,
        )
    )
    return materialize(
        pairs.select("node", "other").distinct(), f"{folder}/possible-bridges"
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _meets_similarity_threshold(
    intersection_size: Column, size_sum: Column, threshold_percent: int
) -> Column:
    """Check whether two sets with the given intersection size meet the Jaccard similarity threshold."""
    return (100 + threshold_percent) * intersection_size.cast(
        "long"
    ) >= threshold_percent * size_sum
