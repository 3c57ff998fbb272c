"""Iterative algorithms on the graph whose nodes are positions and whose edges are played moves.

Every loop checkpoints its state to a workspace, which keeps query plans short and limits recomputation
after an executor failure.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyworks.functions import fen
from plyworks.functions.outcomes import FREQUENCY_THRESHOLD
from plyworks.operators.joins import KeyBloomFilter, LookupJoin
from plyworks.operators.replay import occurrences
from plyworks.operators.rows import report
from plyworks.sources.scratch import Workspace

CHECKPOINT_INTERVAL = 5


def _well_tried(threshold: int) -> Column:
    return F.filter("played", lambda move: move["plays"] > threshold)


def compute_minimax_values(
    tree: DataFrame, steps: int = 40, threshold: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Compute minimax values for `build_opening_tree` output, using moves played more than `threshold` times.

    All positions are updated synchronously in each iteration. Repetitions create cycles, so convergence
    is not guaranteed; if the values do converge, the loop stops early.
    """
    children = _well_tried(threshold)["next_position"]
    # Give each leaf a self-loop so that it keeps its value.
    children_or_self = F.when(F.size("children") > 0, F.col("children")).otherwise(
        F.array("position")
    )
    best_value = (
        F.when(fen.side_to_move_sign("position") == 1, F.max("value"))
        .otherwise(F.min("value"))
        .alias("value")
    )

    with Workspace(tree.sparkSession) as workspace:
        nodes = workspace.table(
            tree.select("position", "result", children.alias("children"))
        )
        edges = nodes.select("position", F.explode(children_or_self).alias("child"))

        def propagate(values: DataFrame) -> DataFrame:
            return (
                edges.join(values.withColumnRenamed("position", "child"), "child")
                .groupBy("position")
                .agg(best_value)
            )

        values = nodes.select("position", F.col("result").alias("value"))
        for iteration in range(1, steps + 1):
            values = propagate(values)
            if iteration % CHECKPOINT_INTERVAL == 0 and iteration < steps:
                values = workspace.table(values)
                if (
                    propagate(values)
                    .join(values, ["position", "value"], "left_anti")
                    .isEmpty()
                ):
                    break
        child_counts = nodes.withColumn("children", F.size("children").cast("bigint"))
        return workspace.result(
            child_counts.join(
                values.withColumnRenamed("value", "minimax_value"), "position"
            )
        )


def build_book_main_lines(
    tree: DataFrame, threshold: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Build the main line from each position in `build_opening_tree` output.

    A line follows the most played move while its play count exceeds `threshold`, and ends before it would
    revisit a position. Each iteration extends every open line with the line that starts at its last
    position (pointer jumping), so the number of joins is logarithmic in line length. Positions where many
    lines converge are hot join keys and are salted.
    """
    sortable_moves = F.transform(
        _well_tried(threshold), lambda move: move.withField("plays", -move["plays"])
    )
    main_move = F.slice(F.sort_array(sortable_moves), 1, 1)
    lines = tree.withColumn("main", main_move).select(
        "position",
        F.concat(F.array("position"), "main.next_position").alias("path"),
        F.col("main.move").alias("moves"),
        (F.size("main") > 0).alias("open"),
    )
    end_position = F.element_at("path", -1)
    # Each position has one main move, so everything after a path's first repeat is also a duplicate.
    combined_path = F.concat("path", F.slice("next_path", 2, F.size("next_moves")))
    path = F.array_distinct(combined_path)
    extended_cols = [
        path.alias("path"),
        F.slice(F.concat("moves", "next_moves"), 1, F.size(path) - 1).alias("moves"),
        (F.col("next_open") & (F.size(path) == F.size(combined_path))).alias("open"),
    ]
    with Workspace(tree.sparkSession) as workspace:
        lines = workspace.table(lines)
        while not lines.filter("open").isEmpty():
            next_lines = lines.toDF("end", "next_path", "next_moves", "next_open")
            open_lines = lines.filter("open").withColumn("end", end_position)
            joined = LookupJoin(open_lines, "end", ["position"], small=False).join(
                open_lines, next_lines
            )
            lines = lines.filter(~F.col("open")).unionByName(
                joined.select("position", *extended_cols)
            )
            lines = workspace.table(lines.hint("rebalance"))
        output_cols = [
            F.array_join("moves", " ").alias("line"),
            F.size("moves").alias("plies"),
            end_position.alias("end_position"),
        ]
        return workspace.result(lines.select("position", *output_cols))


def compute_position_depths(replayed: DataFrame) -> DataFrame:
    """Compute the shortest-path depth of each position from the standard start, given `replay_games` output.

    Breadth-first search would need one iteration per ply of the longest game. Since each game is already a
    path, a single window can propagate a depth along all of it. The loop therefore alternates between
    propagating by game and by position, and the iteration count depends only on how often a shortest
    path switches games.

    Visits are deduplicated by position, previous position and next position, keeping the first in game
    order. This retains both endpoints of at least one occurrence of every move, and limits a position to
    one row per pair of incoming and outgoing edges. Only junctions (positions with several remaining
    visits) can propagate a depth between games, so only they enter the loop; the rest are filled in at
    the end. Each iteration processes only the games in which a depth just decreased, and stores only
    the depths that have decreased.

    Most positions are visited once. Counting position hashes identifies nearly all of these, so their
    text is never shuffled by position.
    """
    position_window = Window.partitionBy("position")
    propagated_depth = F.min(F.col("depth") - F.col("ply")).over(
        Window.partitionBy("uuid").orderBy("ply")
    ) + F.col("ply")

    has_standard_start = F.col("origin") == fen.START_POSITION
    initial_depth = F.when(F.col("position") == fen.START_POSITION, 0).when(
        has_standard_start, F.col("ply")
    )

    def dedup_visits(boards: DataFrame) -> DataFrame:
        distinct_visits = boards.groupBy(
            "position", F.xxhash64("last_position"), F.xxhash64("next_position")
        ).agg(
            F.min(F.struct("uuid", "ply")).alias("visit"),
            F.min("ply").alias("min_ply"),
            F.min("depth").alias("depth"),
        )
        return distinct_visits.select(
            "position",
            "visit.*",
            F.min("min_ply").over(position_window).alias("min_ply"),
            F.min("depth").over(position_window).alias("depth"),
            (F.count("*").over(position_window) > 1).alias("junction"),
            (F.col("visit") == F.min("visit").over(position_window)).alias("reported"),
        )

    def apply_updates(visits: DataFrame, updates: DataFrame) -> DataFrame:
        return visits.join(updates, "position", "left").withColumn(
            "depth", F.least("depth", "offered")
        )

    with Workspace(replayed.sparkSession) as workspace:
        games = workspace.table(replayed.select("uuid", "positions", "moves", "result"))
        boards = occurrences(
            games.withColumn("origin", F.get("positions", 0)), ["uuid", "origin"]
        )
        boards = boards.withColumns(
            {"depth": initial_depth, "digest": F.xxhash64("position")}
        )
        repeated_hashes = workspace.table(
            boards.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
        )
        boards = KeyBloomFilter(repeated_hashes).mark(boards, shared=F.col("digest"))
        deduped = workspace.table(dedup_visits(boards.filter("shared")))
        single_visit_cols = {
            "min_ply": F.col("ply"),
            "junction": F.lit(False),
            "reported": F.lit(True),
        }
        single_visits = (
            boards.filter(~F.col("shared"))
            .withColumns(single_visit_cols)
            .select(deduped.columns)
        )

        junctions = frontier = deduped.filter("junction")
        updates = report(replayed.sparkSession, [], "position string, offered int")
        while True:
            candidates = frontier.withColumn("offered", propagated_depth).filter(
                ~F.col("offered").eqNullSafe(F.col("depth"))
            )
            candidates = candidates.select(
                "position", "offered", F.lit(True).alias("is_new")
            )
            grouped = candidates.union(
                updates.withColumn("is_new", F.lit(False))
            ).groupBy("position")
            updates = workspace.table(
                grouped.agg(
                    F.min("offered").alias("offered"), F.max("is_new").alias("is_new")
                )
            )
            if updates.filter("is_new").isEmpty():
                break
            affected_games = (
                junctions.join(updates.filter("is_new"), "position", "left_semi")
                .select("uuid")
                .distinct()
            )
            frontier = apply_updates(
                junctions.join(workspace.table(affected_games), "uuid", "left_semi"),
                updates,
            )

        shared_visits = deduped.filter(~F.col("junction")).union(
            apply_updates(junctions, updates).select(deduped.columns)
        )
        depths = (
            shared_visits.union(single_visits)
            .withColumn("depth", propagated_depth)
            .filter("reported")
        )
        return workspace.result(depths.select("position", "depth", "min_ply"))
