"""Distribution and correlation queries that produce the data for charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemgauge.operators import activity, distributions
from itemgauge.operators.correlation import correlation_matrix, trendline
from itemgauge.queries import sql
from itemgauge.schemas import SECONDS
from itemgauge.scratch import materialize
from itemgauge.sources.tables import read_table

_PLOT_COLUMNS = ("grade_level", "questions_seen", "score_pct")


def _histogram_sql(values_sql: str, bins: int) -> str:
    return f"""(
    WITH numbers AS (SELECT v::DOUBLE AS v FROM ({values_sql}) WHERE v IS NOT NULL),
    spanned AS (
        SELECT v, min(v) OVER () - pad AS low, max(v) OVER () + pad AS high, count(*) OVER () AS n
        FROM (SELECT v, if(min(v) OVER () = max(v) OVER (), 0.5, 0) AS pad FROM numbers)),
    placed AS (
        SELECT low, high, n, least(floor({bins} * (v - low) / (high - low)), {bins - 1})::INT
            AS bin_no, 1 AS weight FROM spanned
        UNION ALL SELECT *, unnest(range({bins}))::INT, 0
            FROM (SELECT DISTINCT low, high, n FROM spanned))
    SELECT bin_no, low + bin_no * (high - low) / {bins} AS bin_from,
        low + (bin_no + 1) * (high - low) / {bins} AS bin_to, sum(weight)::BIGINT AS row_count,
        sum(weight) / (n * (high - low) / {bins}) AS density
    FROM placed GROUP BY bin_no, low, high, n)"""


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-bin histogram of all archived answer durations, with counts and densities."""
    bins_df = distributions.histogram(
        read_table(spark, data_dir, "answer_archive"), SECONDS, 200
    )
    return bins_df.withColumnRenamed("row_count", "answers")


DURATION_HISTOGRAM_SQL = f"""
SELECT * RENAME (row_count AS answers)
FROM {_histogram_sql(f"SELECT seconds AS v FROM {sql.ARCHIVE}", 200)}"""


def attempt_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 100-bin histograms of attempts per user and per question.

    Only answers within the duration limit are counted.
    """
    answers_df = activity.filter_by_max_duration(
        read_table(spark, data_dir, "answer_archive")
    )
    ids_df = answers_df.select(
        F.col("user_id").alias("user"), F.col("question_id").alias("question")
    )
    unpivoted_df = ids_df.unpivot([], ids_df.columns, "entity", "id").dropna()
    counts_df = materialize(unpivoted_df.groupBy("entity", "id").count().drop("id"))

    def build_histogram(entity: str) -> DataFrame:
        bins_df = distributions.histogram(
            counts_df.filter(F.col("entity") == entity), "count", 100
        )
        entity_count = F.col("row_count").alias("members")
        return bins_df.select(
            F.lit(entity).alias("entity"), *bins_df.columns[:3], entity_count
        )

    return build_histogram("user").union(build_histogram("question"))


ATTEMPT_HISTOGRAMS_SQL = " UNION ALL ".join(
    f"SELECT '{entity}' AS entity, bin_no, bin_from, bin_to, row_count AS members FROM "
    + _histogram_sql(
        f"""SELECT count(*) AS v FROM {sql.ATTENTIVE_ANSWERS}
        WHERE {entity}_id IS NOT NULL GROUP BY {entity}_id""",
        100,
    )
    for entity in ("user", "question")
)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of elapsed time per question, in milliseconds."""
    log_df = read_table(spark, data_dir, "answer_log")
    return distributions.box_plot_stats(log_df, "elapsed_time", by="question_id")


BOX_STATS_SQL = """
WITH boxed AS (
    SELECT question_id, elapsed_time::DOUBLE AS v,
        quantile_cont(elapsed_time::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY question_id) AS q
    FROM answer_log WHERE question_id IS NOT NULL AND elapsed_time IS NOT NULL)
SELECT question_id, count(*) AS value_count, q[1] AS q1, q[2] AS median, q[3] AS q3,
    min(v) FILTER (inside) AS whisker_low, max(v) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, v BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM boxed)
GROUP BY question_id, q"""


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the mean duration per question."""
    answers_df = activity.filter_by_max_duration(
        read_table(spark, data_dir, "answer_archive")
    )
    means_df = materialize(
        activity.question_times(answers_df, with_median=False).select("avg_time")
    )
    return distributions.kernel_density(means_df, "avg_time").withColumnRenamed(
        "value", "seconds"
    )


KERNEL_DENSITY_SQL = f"""
WITH means AS (
    SELECT {sql.MEAN_SECONDS} AS v FROM {sql.ATTENTIVE_ANSWERS}
    WHERE question_id IS NOT NULL GROUP BY question_id HAVING count(*) >= 5),
spread AS (
    SELECT v, min(v) OVER () AS low, max(v) OVER () AS high,
        stddev_samp(v) OVER () * pow(count(*) OVER (), -0.2) AS h
    FROM means),
kernels AS (
    SELECT *, low + point_no * (high - low) / 199 AS seconds
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM spread WHERE low < high))
SELECT point_no, seconds, avg(exp(-pow((seconds - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM kernels GROUP BY point_no, seconds"""


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise 2D histograms of grade level, questions seen and score."""
    return distributions.pair_density(
        read_table(spark, data_dir, "exam_sittings"), _PLOT_COLUMNS
    )


PAIR_DENSITY_SQL = f"""
WITH binned AS (
    SELECT sitting_id, column_name,
        if(low = high, 0, least(floor(30 * (value - low) / (high - low)), 29))::INT AS bin
    FROM (SELECT *, min(value) OVER w AS low, max(value) OVER w AS high FROM {sql.SITTING_VALUES}
        WHERE value IS NOT NULL AND column_name IN {_PLOT_COLUMNS}
        WINDOW w AS (PARTITION BY column_name)))
SELECT x.column_name AS column_x, y.column_name AS column_y, x.bin AS bin_x, y.bin AS bin_y,
    count(*) AS row_count
FROM binned x JOIN binned y ON x.sitting_id = y.sitting_id AND x.column_name < y.column_name
GROUP BY ALL"""


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every duration in the answer log, numbered in timestamp order."""
    log_df = read_table(spark, data_dir, "answer_log")
    return distributions.ordered_series(log_df, "timestamp_ms", "elapsed_time")


ORDERED_SERIES_SQL = """
SELECT row_id, row_number() OVER (ORDER BY timestamp_ms NULLS LAST, row_id) AS point_no,
    timestamp_ms, elapsed_time
FROM answer_log"""


def ols_trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of minutes spent on questions seen across exam sittings."""
    sittings_df = read_table(spark, data_dir, "exam_sittings")
    return trendline(sittings_df, "questions_seen", "minutes_spent")


OLS_TRENDLINE_SQL = f"""
SELECT count(*) AS row_count,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (SELECT questions_seen AS x, minutes_spent AS y FROM {sql.SITTINGS})
WHERE x IS NOT NULL AND y IS NOT NULL"""


def _compute_correlations(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    sittings_df = read_table(spark, data_dir, "exam_sittings")
    return correlation_matrix(sittings_df, sql.MEASUREMENTS, method)


def _correlation_matrix_sql(coefficients_sql: str) -> str:
    """Build a correlation matrix query.

    ``coefficients_sql`` must read the ``points`` CTE and return a ``coefficient`` per column pair.
    """
    return f"""
    WITH numbers AS (SELECT * FROM {sql.SITTING_VALUES} WHERE value IS NOT NULL),
    points AS (
        SELECT a.column_name AS column_x, b.column_name AS column_y, a.value AS x, b.value AS y
        FROM numbers a JOIN numbers b USING (sitting_id)),
    sizes AS (
        SELECT column_x, column_y, count(*) AS n, min(x) < max(x) AND min(y) < max(y) AS varies
        FROM points GROUP BY ALL),
    pairs AS (
        SELECT column_x, unnest({list(sql.MEASUREMENTS)}) AS column_y
        FROM (SELECT unnest({list(sql.MEASUREMENTS)}) AS column_x))
    SELECT column_x, column_y, coalesce(n, 0) AS row_count,
        if(varies, coefficient, NULL) AS coefficient
    FROM pairs LEFT JOIN sizes USING (column_x, column_y)
    LEFT JOIN ({coefficients_sql}) USING (column_x, column_y)"""


def corr_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the exam sitting measurements."""
    return _compute_correlations(spark, data_dir, "pearson")


CORR_PEARSON_SQL = _correlation_matrix_sql(
    "SELECT column_x, column_y, corr(x, y) AS coefficient FROM points GROUP BY ALL"
)


def corr_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation matrix of the exam sitting measurements."""
    return _compute_correlations(spark, data_dir, "spearman")


CORR_SPEARMAN_SQL = _correlation_matrix_sql("""
    SELECT column_x, column_y, corr(rank_x, rank_y) AS coefficient FROM (
        SELECT column_x, column_y,
            rank() OVER by_x + count(*) OVER by_x AS rank_x,
            rank() OVER by_y + count(*) OVER by_y AS rank_y
        FROM points
        WINDOW by_x AS (PARTITION BY column_x, column_y ORDER BY x),
            by_y AS (PARTITION BY column_x, column_y ORDER BY y))
    GROUP BY ALL""")


def corr_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kendall tau-b correlation matrix of the exam sitting measurements."""
    return _compute_correlations(spark, data_dir, "kendall")


# Naive O(n^2) implementation that compares all pairs of distinct points; only suits small tables.
CORR_KENDALL_SQL = _correlation_matrix_sql("""
    WITH cells AS (SELECT *, count(*) AS w FROM points GROUP BY ALL)
    SELECT column_x, column_y, sum(a.w * b.w * sign(a.x - b.x) * sign(a.y - b.y))
        / sqrt(sum(a.w * b.w * (a.x != b.x)::INT) * sum(a.w * b.w * (a.y != b.y)::INT))
        AS coefficient
    FROM cells a JOIN cells b USING (column_x, column_y) GROUP BY ALL""")
