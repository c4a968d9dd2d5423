"""Find and traverse release folders in the cloud drive listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarca.operators.balance import skew_join
from demarca.operators.hierarchy import find_ancestors, find_paths_from_roots
from demarca.workspace import scratch_table

FOLDER_MIME_TYPE = "application/vnd.google-apps.folder"


def is_folder() -> Column:
    return F.col("mime_type") == FOLDER_MIME_TYPE


def parent_set() -> Column:
    """Return an entry's sorted, distinct, non-null parent ids, so that siblings compare equal."""
    return F.expr("sort_array(array_distinct(array_compact(parents)))")


def explode_parents(entries: DataFrame) -> DataFrame:
    """Return one row per entry and ``parent``."""
    return entries.withColumn("parent", F.explode(parent_set())).drop("parents")


def find_release_folders(releases: DataFrame, entries: DataFrame) -> DataFrame:
    """For each release, count the folders whose name contains its id and pick the closest match."""
    candidates = _find_candidate_folders(releases, entries.filter(is_folder()))
    return releases.join(candidates, "release_id", "left").selectExpr(
        "release_id",
        "zeroifnull(n_candidates) AS n_candidates",
        "closest.entry_id AS folder_id",
        "closest.entry_name AS folder_name",
        "closest.entry_name <=> release_id AS exact_name",
    )


def _find_candidate_folders(releases: DataFrame, folders: DataFrame) -> DataFrame:
    """Return ``n_candidates`` and the ``closest`` match for each release with a matching folder.

    A "contains" condition would need a cross join of releases and folders. Instead, each name is
    exploded into substrings of the few distinct release id lengths, which allows an equi-join.
    """
    id_lengths = releases.agg(F.collect_set(F.length("release_id"))).scalar()
    substrings = "transform(sequence(1, length(entry_name) - width + 1), i -> substr(entry_name, i, width))"
    folder_substrings = (
        folders.select("entry_id", "entry_name")
        .distinct()
        .withColumn("widths", id_lengths)
        .withColumn("width", F.explode("widths"))
        .filter("width <= length(entry_name)")
        .selectExpr(
            "entry_id",
            "entry_name",
            f"explode(array_distinct({substrings})) AS release_id",
        )
    )
    release_ids = releases.select("release_id")
    closest = F.expr("min(struct(length(entry_name), entry_name, entry_id)) AS closest")
    return (
        skew_join(folder_substrings, release_ids, "release_id", "semi")
        .groupBy("release_id")
        .agg(F.count("*").alias("n_candidates"), closest)
    )


def walk_releases(releases: DataFrame, entries: DataFrame) -> DataFrame:
    """List each release's folder and its non-trashed descendants, one row per entry and ``path``.

    Only folders are traversed; files are attached to the reachable folders in a single join.
    """
    all_folders = scratch_table(
        entries.filter(is_folder()).select(
            "entry_id", "parents", "entry_name", "trashed"
        )
    )
    candidates = _find_candidate_folders(releases, all_folders)
    roots = scratch_table(
        candidates.selectExpr("release_id AS root", "closest.entry_id AS node")
    )
    edges = explode_parents(all_folders.filter("NOT trashed")).selectExpr(
        "entry_id AS node", "parent", "entry_name AS name"
    )
    folders = find_paths_from_roots(edges.distinct(), roots).withColumnRenamed(
        "root", "release_id"
    )
    children = explode_parents(entries.filter("NOT trashed"))
    files = skew_join(
        children.filter(~is_folder()),
        folders.withColumnRenamed("node", "parent"),
        "parent",
    ).selectExpr(
        "release_id",
        "entry_id",
        "path || '/' || entry_name AS path",
        "depth + 1 AS depth",
        "mime_type",
        "byte_size",
        "modified_at",
    )
    folders = folders.withColumnRenamed("node", "entry_id").withColumn(
        "mime_type", F.lit(FOLDER_MIME_TYPE)
    )
    return (
        files.unionByName(folders, allowMissingColumns=True)
        .groupBy(
            "release_id", "entry_id", "path", "mime_type", "byte_size", "modified_at"
        )
        .agg(F.min("depth").alias("depth"))
        .withColumn("is_folder", is_folder())
    )


def join_ancestors(parent_sets: DataFrame, parent_ancestors: DataFrame) -> DataFrame:
    """Expand each row of ``parent_sets`` to one row per ``ancestor``, including its ``parents``."""
    direct = parent_sets.withColumn("node", F.explode("parents"))
    indirect = skew_join(direct, parent_ancestors, "node").drop("node")
    return direct.withColumnRenamed("node", "ancestor").unionByName(indirect).distinct()


def flag_ancestry_errors(entries: DataFrame) -> DataFrame:
    """Flag non-trashed entries that are in or below a cycle, or have a trashed or unknown ancestor.

    Siblings share their ancestors, so these are computed once per set of parents.
    """
    entries = entries.select("entry_id", "trashed", parent_set().alias("parents"))
    edges = explode_parents(entries).selectExpr("entry_id AS node", "parent")
    non_leaf_edges = skew_join(
        edges, edges.selectExpr("parent AS node").distinct(), "node", "semi"
    )
    parent_ancestors = find_ancestors(non_leaf_edges)
    cyclic = parent_ancestors.filter("node = ancestor").selectExpr(
        "node AS entry_id", "true AS cyclic"
    )
    entries = (
        entries.distinct().join(cyclic, "entry_id", "left").fillna(False, ["cyclic"])
    )
    active_entries = entries.filter("NOT trashed AND size(parents) > 0")

    ancestors = join_ancestors(
        active_entries.select("parents").distinct(), parent_ancestors
    )
    ancestor_flags = entries.selectExpr("entry_id AS ancestor", "trashed", "cyclic")
    inherited_flags = (
        skew_join(ancestors, ancestor_flags, "ancestor", "left")
        .groupBy("parents")
        .agg(
            F.count("trashed").alias("n_known"),
            F.count_if("cyclic").alias("n_cyclic"),
            F.expr("count_if(trashed) > 0 AS below_trash"),
            F.expr("bool_or(trashed IS NULL) AS dangling"),
        )
        .filter("n_cyclic > 0 OR below_trash OR dangling")
    )
    return skew_join(active_entries, inherited_flags, "parents").selectExpr(
        "entry_id",
        "cyclic AS in_cycle",
        "n_cyclic > int(cyclic) AS below_cycle",
        "below_trash",
        "dangling",
        "n_known - int(cyclic) AS n_ancestors",
    )


def compute_folder_totals(entries: DataFrame) -> DataFrame:
    """Compute recursive folder, file and byte totals per folder, excluding trashed entries.

    Each descendant is counted once. Siblings are pre-aggregated, so after one scan the cost scales
    with the number of folders, not files.
    """
    active_entries = (
        entries.filter("NOT trashed")
        .select(
            "entry_id",
            "byte_size",
            is_folder().alias("is_folder"),
            parent_set().alias("parents"),
        )
        .distinct()
    )
    folders = active_entries.filter("is_folder")
    folder_ancestors = find_ancestors(
        explode_parents(folders).selectExpr("entry_id AS node", "parent")
    )
    sibling_totals = active_entries.groupBy("parents").agg(
        F.expr("count_if(is_folder) AS n_folders"),
        F.expr("count_if(NOT is_folder) AS n_files"),
        F.expr("sum(IF(is_folder, 0, zeroifnull(byte_size))) AS total_bytes"),
        F.expr("count_if(NOT is_folder AND byte_size IS NULL) AS n_unsized"),
    )
    metric_columns = sibling_totals.columns[1:]
    # A folder in a cycle is its own descendant, so subtract it from its own count.
    cycle_adjustments = folder_ancestors.filter("node = ancestor").selectExpr(
        "ancestor", "-1L AS n_folders"
    )
    totals = (
        join_ancestors(sibling_totals, folder_ancestors)
        .unionByName(cycle_adjustments, allowMissingColumns=True)
        .groupBy("ancestor")
        .sum(*metric_columns)
        .toDF("folder_id", *metric_columns)
    )
    return (
        folders.selectExpr("entry_id AS folder_id")
        .join(totals, "folder_id", "left")
        .fillna(0)
    )
