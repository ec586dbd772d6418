"""Jobs that prepare listening lines for recommendation and score a popularity baseline.

Lines are the activity-filtered cleaned log. They are split at random per line, cold users
(only test lines) are repaired by moving part of their lines to training, and held-out songs
become each listener's ground truth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.randomness import line_key
from tunelake.operators import activity as act
from tunelake.operators.cleaning import PLAY_COLUMNS, packed_user, unpacked_user
from tunelake.operators.metrics import ranking_metrics
from tunelake.operators.ranking import rank_within_groups
from tunelake.operators.sampling import cold_rows, random_split, repair_cold_start as repair
from tunelake.plans.plays import CLEANED_PLAYS_CTE, cleaned_plays
from tunelake.plans.splits import uniform_sql
from tunelake.session import materialized

SEED = 42

_KEY_SQL = "(src_file || '#' || line_no::VARCHAR)"

#: Activity-filtered lines (``active``), the random split (``rsplit``) and the repaired split
#: (``repaired``), as a CTE prefix.
SPLIT_PLAYS_CTE = CLEANED_PLAYS_CTE + f""",
rsplit AS (
    SELECT src_file, line_no, user_id, song_id, plays, {uniform_sql('split', _KEY_SQL)} < 0.75 AS is_train
    FROM active
),
cold_users AS (SELECT user_id FROM rsplit GROUP BY user_id HAVING NOT bool_or(is_train)),
moved AS (
    SELECT src_file, line_no FROM (
        SELECT src_file, line_no,
               row_number() OVER (PARTITION BY user_id ORDER BY {uniform_sql('repair', _KEY_SQL)}, {_KEY_SQL}) AS rn,
               count(*) OVER (PARTITION BY user_id) AS n
        FROM rsplit WHERE user_id IN (SELECT user_id FROM cold_users)
    ) WHERE rn <= greatest(1, ceil(n * 0.75) - 1)
),
repaired AS (
    SELECT r.src_file, r.line_no, r.user_id, r.song_id, r.plays, r.is_train OR m.src_file IS NOT NULL AS is_train
    FROM rsplit r LEFT JOIN moved m ON r.src_file = m.src_file AND r.line_no = m.line_no
),
top_songs AS (
    SELECT song_id, sum(plays)::BIGINT AS play_count,
           row_number() OVER (ORDER BY sum(plays) DESC, song_id) AS rank
    FROM repaired WHERE is_train GROUP BY song_id ORDER BY rank LIMIT 10
),
rel AS (SELECT DISTINCT user_id, song_id FROM repaired WHERE NOT is_train)
"""

INDEX_IDS_SQL = CLEANED_PLAYS_CTE + """
SELECT 'user' AS kind, user_id AS id, count(*) AS rows,
       (row_number() OVER (ORDER BY count(*) DESC, user_id) - 1)::INTEGER AS code
FROM active GROUP BY user_id
UNION ALL
SELECT 'song', song_id, count(*), (row_number() OVER (ORDER BY count(*) DESC, song_id) - 1)::INTEGER
FROM active GROUP BY song_id
"""

RANDOM_SPLIT_PLAYS_SQL = SPLIT_PLAYS_CTE + "SELECT * FROM rsplit"

COLD_START_USERS_SQL = SPLIT_PLAYS_CTE + """
SELECT user_id, count(*) AS test_rows FROM rsplit WHERE user_id IN (SELECT user_id FROM cold_users) GROUP BY user_id
"""

REPAIR_COLD_START_SQL = SPLIT_PLAYS_CTE + "SELECT * FROM repaired"

COLD_START_LINE_COUNTS_SQL = SPLIT_PLAYS_CTE + """,
stages AS (SELECT 'before' AS stage, * FROM rsplit UNION ALL SELECT 'after', * FROM repaired),
users AS (SELECT stage, user_id, bool_or(is_train) AS known FROM stages GROUP BY stage, user_id)
SELECT s.stage,
       count(*) FILTER (WHERE is_train) AS train_rows,
       count(*) FILTER (WHERE NOT is_train) AS test_rows,
       count(*) FILTER (WHERE NOT is_train AND NOT known) AS cold_rows,
       count(DISTINCT s.user_id) FILTER (WHERE NOT known) AS cold_users
FROM stages s JOIN users u ON s.stage = u.stage AND s.user_id = u.user_id
GROUP BY s.stage
"""

COLD_SONG_COUNTS_SQL = SPLIT_PLAYS_CTE + """
SELECT count(*) AS test_rows,
       count(*) FILTER (WHERE song_id NOT IN (SELECT song_id FROM repaired WHERE is_train)) AS cold_song_rows,
       count(DISTINCT song_id) FILTER (WHERE song_id NOT IN (SELECT song_id FROM repaired WHERE is_train)) AS cold_songs
FROM repaired WHERE NOT is_train
"""

RELEVANT_ITEMS_SQL = SPLIT_PLAYS_CTE + """
SELECT user_id, list(song_id ORDER BY p DESC, song_id) AS songs FROM (
    SELECT user_id, song_id, sum(plays) AS p FROM repaired WHERE NOT is_train GROUP BY user_id, song_id
) GROUP BY user_id
"""

POPULARITY_TOP_SONGS_SQL = SPLIT_PLAYS_CTE + "SELECT rank::INTEGER AS rank, song_id, play_count FROM top_songs"

POPULARITY_RANKING_METRICS_SQL = SPLIT_PLAYS_CTE + """,
m AS (SELECT user_id, count(*) AS m FROM rel GROUP BY user_id),
hits AS (
    SELECT rel.user_id, t.rank, row_number() OVER (PARTITION BY rel.user_id ORDER BY t.rank) AS j
    FROM rel JOIN top_songs t ON rel.song_id = t.song_id
),
per AS (
    SELECT m.user_id, m.m,
           count(h.rank) FILTER (WHERE h.rank <= 10) AS hk,
           coalesce(sum(CASE WHEN h.rank <= 10 THEN 1 / log2(h.rank + 1) ELSE 0 END), 0) AS dcg,
           coalesce(sum(h.j / h.rank), 0) AS aps
    FROM m LEFT JOIN hits h ON m.user_id = h.user_id GROUP BY m.user_id, m.m
)
SELECT count(*) AS users, avg(hk / 10.0) AS precision_at_10,
       avg(dcg / list_sum(list_transform(range(1, least(m, 10) + 1), lambda i: 1 / log2(i + 1)))) AS ndcg_at_10,
       avg(aps / m) AS map
FROM per
"""


# ---------------------------------------------------------------------------------------------


def active_plays(spark: SparkSession, root: str) -> DataFrame:
    """Activity-filtered cleaned lines (users with > 5 lines, then songs with > 34).

    Listener ids travel as bytes, half as long as their text.
    """
    packed = cleaned_plays(spark, root).withColumn("user", packed_user()).drop("user_id")
    active = act.activity_filter(packed.withColumnRenamed("user", "user_id"), materialize=True)
    return active.withColumn("user_id", unpacked_user("user_id")).select(*PLAY_COLUMNS)


def id_index(lines: DataFrame) -> DataFrame:
    """``kind, id, rows, code``: dense codes per kind from 0, most lines first, ties by id."""
    users = lines.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit("user"))
    songs = lines.groupBy(F.col("song_id").alias("id")).agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit("song"))
    ids = users.unionByName(songs)
    coded = rank_within_groups(ids, ["kind"], [F.col("rows").desc(), F.col("id").asc()], "_rank")
    return coded.select("kind", "id", "rows", (F.col("_rank") - 1).cast("int").alias("code"))


def index_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense integer codes of listener and song ids, most active first."""
    return id_index(active_plays(spark, root))


def split_plays(lines: DataFrame, seed: int = SEED, fraction: float = 0.75) -> DataFrame:
    return random_split(lines, line_key(), seed, fraction)


def random_split_plays(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Reproducible 75/25 split of the activity-filtered lines, each line decided alone."""
    return split_plays(active_plays(spark, root), seed)


def cold_start_users(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Listeners whose lines all fell on the test side, with their test line counts."""
    cold = cold_rows(random_split_plays(spark, root, seed))
    return cold.groupBy("user_id").agg(F.count(F.lit(1)).alias("test_rows"))


def repaired_plays(lines: DataFrame, seed: int = SEED, min_train: int = 1) -> DataFrame:
    """Random split followed by the cold-start repair.

    The split is written once: finding cold users, ranking their lines and merging the
    moves all read it, instead of each re-running the cleaning and activity filter.
    """
    return repaired_split(materialized(split_plays(lines, seed)), seed, min_train)


def repaired_split(split: DataFrame, seed: int = SEED, min_train: int = 1) -> DataFrame:
    """The cold-start repair of a split that is already written."""
    return repair(split, line_key(), ["src_file", "line_no"], seed, "0.75", min_train)


def repair_cold_start(spark: SparkSession, root: str, seed: int = SEED, min_train: int = 1) -> DataFrame:
    """Random split in which every listener with test lines also has training lines."""
    return repaired_plays(active_plays(spark, root), seed, min_train)


def split_line_counts(split: DataFrame, stage: str) -> DataFrame:
    """Training, test and test-only lines, and test-only users, of one split."""
    per_user = split.groupBy("user_id").agg(
        F.count_if(F.col("is_train")).alias("tr"), F.count_if(~F.col("is_train")).alias("te")
    )
    cold = F.col("tr") == 0
    return per_user.agg(
        F.coalesce(F.sum("tr"), F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce(F.sum("te"), F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce(F.sum(F.when(cold, F.col("te"))), F.lit(0)).cast("long").alias("cold_rows"),
        F.count_if(cold & (F.col("te") > 0)).alias("cold_users"),
    ).select(F.lit(stage).alias("stage"), "*")


def cold_start_line_counts(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Training, test and test-only lines before and after the cold-start repair."""
    split = materialized(random_split_plays(spark, root, seed))
    before = split_line_counts(split, "before")
    after = split_line_counts(repaired_split(split, seed), "after")
    return before.unionByName(after)


def relevant_songs(split: DataFrame) -> DataFrame:
    """Per listener with test lines: its held-out songs by descending plays, ties by song id.

    Plays are summed per (user, song) first, so the list holds each song once; its length is
    bounded by the song catalogue.
    """
    per_song = split.where(~F.col("is_train")).groupBy("user_id", "song_id").agg(F.sum("plays").alias("p"))
    lists = per_song.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("p")).alias("neg"), F.col("song_id")))).alias("_s")
    )
    return lists.select("user_id", F.transform("_s", lambda s: s["song_id"]).alias("songs"))


def relevant_items(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Ground truth for ranking metrics: each listener's held-out songs, most played first."""
    return relevant_songs(repair_cold_start(spark, root, seed))


def popular_songs(split: DataFrame, k: int = 10) -> DataFrame:
    """The k songs with most training plays: ``rank, song_id, play_count``."""
    train = split.where(F.col("is_train"))
    per_song = train.groupBy("song_id").agg(F.sum("plays").cast("long").alias("play_count"))
    return act.top_n(per_song, "play_count", "song_id", k).select(
        F.col("rank").cast("int").alias("rank"), "song_id", "play_count"
    )


def popularity_top_songs(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The ten songs with most training plays, recommended to every listener by the baseline."""
    return popular_songs(repair_cold_start(spark, root, seed))


def popularity_ranking_metrics(spark: SparkSession, root: str, seed: int = SEED, k: int = 10) -> DataFrame:
    """Precision@10, NDCG@10 and MAP of the popularity baseline against held-out songs.

    The baseline list has k songs, so the hits are a join of the relevant pairs with a
    k-row table (broadcast: its size is k); no per-user list is materialised.
    """
    split = repair_cold_start(spark, root, seed)
    top = popular_songs(split, k)
    rel = split.where(~F.col("is_train")).select("user_id", "song_id").distinct()
    hits = rel.join(F.broadcast(top.select("song_id", "rank")), "song_id").select("user_id", "rank")
    return ranking_metrics(hits, rel, k)


def cold_song_counts(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Held-out lines whose song has no training line after the cold-start repair (the
    factorisation scores them NaN), and the number of such songs, next to all test lines.

    Per-song training and test counts come from one aggregation, so a hit song costs no more
    than any other.
    """
    split = repair_cold_start(spark, root, seed)
    per_song = split.groupBy("song_id").agg(
        F.count_if(F.col("is_train")).alias("tr"), F.count_if(~F.col("is_train")).alias("te")
    )
    cold = F.col("tr") == 0
    return per_song.agg(
        F.coalesce(F.sum("te"), F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce(F.sum(F.when(cold, F.col("te"))), F.lit(0)).cast("long").alias("cold_song_rows"),
        F.count_if(cold & (F.col("te") > 0)).alias("cold_songs"),
    )
