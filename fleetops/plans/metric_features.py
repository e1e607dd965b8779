"""Feature preparation over sampled host metrics.

The feature vector of a sample is F = (cpu_pct, mem_pct, iowait_pct,
net_mbps, load_1m); a sample is complete when all five are present (not null
and not NaN; -1 is a value).  Transformers are ``pyspark.ml.feature`` stages:
they run as JVM expressions, and their ``fit`` steps are distributed
aggregates whose results (medians, label lists, category maps, scalers,
components) are model-sized.
"""

from __future__ import annotations

from pyspark.ml.feature import (
    PCA, Binarizer, Bucketizer, Normalizer, OneHotEncoder, StandardScaler, StringIndexer,
    StringIndexerModel, VectorAssembler, VectorIndexer,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetops.functions.numeric import is_present
from fleetops.functions.vectors import (
    as_array, as_vector, dense_from_sparse, sparse_indices, sparse_values,
)
from fleetops.operators.quantiles import exact_lower_median
from fleetops.session import prepare_session
from fleetops.sources.tables import read_table

FEATURES = ["cpu_pct", "mem_pct", "iowait_pct", "net_mbps", "load_1m"]
DEFAULT_NET_SPLITS = [float("-inf"), -0.5, 0.0, 0.5, float("inf")]


def host_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The host metric samples, read with their declared schema."""
    prepare_session(spark)
    return read_table(spark, sf_dir, "host_metrics")


def complete_rows(metrics: DataFrame) -> DataFrame:
    """Samples whose five features are all present."""
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & is_present(c)
    return metrics.where(cond)


def feature_array() -> F.Column:
    """F as an array of doubles, in feature order."""
    return F.array(*[F.col(c).cast("double") for c in FEATURES])


def feature_table(metrics: DataFrame) -> DataFrame:
    """(sample_id, features array<double>, label = latency_ms) of complete samples."""
    return complete_rows(metrics).select(
        "sample_id", feature_array().alias("features"), F.col("latency_ms").alias("label"))


def with_feature_vector(metrics: DataFrame, out: str = "features") -> DataFrame:
    """Complete samples with F as an ML vector column."""
    return complete_rows(metrics).withColumn(out, as_vector(feature_array()))


# Jobs ----------------------------------------------------------------------------

def metric_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete samples as (sample_id, features, label)."""
    return feature_table(host_metrics(spark, sf_dir))


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack two tables by position, keeping duplicates."""
    return a.union(b)


def sparse_metric_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """F in sparse layout (size, indices, values) and rebuilt densely from it."""
    table = feature_table(host_metrics(spark, sf_dir))
    idx = sparse_indices("features")
    layout = table.select("sample_id", "features", idx.alias("indices")).select(
        "sample_id", F.size("features").alias("size"), "indices",
        sparse_values("features", F.col("indices")).alias("values"))
    return layout.select("sample_id", "size", "indices", "values",
                         dense_from_sparse(F.col("size"), F.col("indices"), F.col("values")).alias("dense"))


def bucketize_net(spark: SparkSession, sf_dir: str, splits: list[float] | None = None) -> DataFrame:
    """Bucket index of net_mbps for half-open intervals [splits[i], splits[i+1])."""
    bucketizer = Bucketizer(splits=splits or DEFAULT_NET_SPLITS, inputCol="net_mbps",
                            outputCol="bucket", handleInvalid="keep")
    return bucketizer.transform(host_metrics(spark, sf_dir)).select("sample_id", "net_mbps", "bucket")


def impute_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """cpu_pct and mem_pct with missing values replaced by the column's (lower) median.

    The medians are exact observed values, found by distributed selection
    (``fleetops.operators.quantiles``) instead of gathering the columns.
    """
    metrics = host_metrics(spark, sf_dir)
    filled = metrics
    for c in ("cpu_pct", "mem_pct"):
        median = exact_lower_median(metrics, c)
        filled = filled.withColumn(c, F.when(is_present(c), F.col(c)).otherwise(F.lit(median).cast("double")))
    return filled.select("sample_id", "cpu_pct", "mem_pct")


def binarize_iowait(spark: SparkSession, sf_dir: str, threshold: float = 0.5) -> DataFrame:
    """1.0 when iowait_pct is strictly above the threshold, else 0.0 (NaN gives 0.0)."""
    binarizer = Binarizer(threshold=threshold, inputCol="iowait_pct", outputCol="flag")
    return binarizer.transform(host_metrics(spark, sf_dir)).select("sample_id", "flag")


def fit_label_indexer(df: DataFrame, col: str, out: str, keep_invalid: bool = True) -> StringIndexerModel:
    """Codes by descending frequency, ties by value.

    With ``keep_invalid`` null and unseen values get the label count as code
    (and the code space has one extra slot); without it they are an error.
    """
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc",
                         handleInvalid="keep" if keep_invalid else "error").fit(df)


def index_os(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Operating system codes, most frequent first."""
    metrics = host_metrics(spark, sf_dir)
    model = fit_label_indexer(metrics, "os", "os_index")
    return model.transform(metrics).select("sample_id", "os", "os_index")


def restore_labels(codes: F.Column, labels: list[str]) -> F.Column:
    """Code to label through the fitted label list; the code after the last label (null) gives null."""
    table = F.array(*[F.lit(label) for label in labels])
    idx = codes.cast("int")
    return F.when((idx >= 0) & (idx < len(labels)), F.element_at(table, idx + 1))


def restore_os(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes mapped back to operating system labels; the round trip is the identity."""
    metrics = host_metrics(spark, sf_dir)
    model = fit_label_indexer(metrics, "os", "os_index")
    coded = model.transform(metrics)
    return coded.select("sample_id", "os_index",
                        restore_labels(F.col("os_index"), list(model.labels)).alias("restored"))


def one_hot_os(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot operating system vectors with the last category dropped (all zeros)."""
    metrics = host_metrics(spark, sf_dir).where(F.col("os").isNotNull())
    coded = fit_label_indexer(metrics, "os", "os_index", keep_invalid=False).transform(metrics)
    encoder = OneHotEncoder(inputCol="os_index", outputCol="os_onehot", dropLast=True).fit(coded)
    return encoder.transform(coded).select("sample_id", as_array("os_onehot").alias("os_vec"))


def categorical_slots(spark: SparkSession, sf_dir: str, max_categories: int = 10) -> DataFrame:
    """Slots judged categorical by a vector indexer, with each value's code.

    Vector: (datacenter code, floor(cpu_pct / 10), load_1m).  A slot with at
    most ``max_categories`` distinct values is categorical; 0.0 gets code 0
    and the other values follow in ascending order.
    """
    metrics = host_metrics(spark, sf_dir).where(is_present("cpu_pct"))
    coded = fit_label_indexer(metrics, "datacenter", "dc_index").transform(metrics)
    vectors = coded.select(as_vector(F.array(
        F.col("dc_index"), F.floor(F.col("cpu_pct") / 10).cast("double"), F.col("load_1m"))).alias("v"))
    model = VectorIndexer(inputCol="v", outputCol="vi", maxCategories=max_categories).fit(vectors)
    rows = [(int(slot), float(value), int(code))
            for slot, mapping in model.categoryMaps.items() for value, code in mapping.items()]
    return spark.createDataFrame(rows, "slot int, value double, code int")


def standardize_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each feature divided by its sample standard deviation, without centring (constant slot -> 0)."""
    vectors = with_feature_vector(host_metrics(spark, sf_dir))
    scaler = StandardScaler(inputCol="features", outputCol="scaled_v", withStd=True, withMean=False).fit(vectors)
    return scaler.transform(vectors).select("sample_id", as_array("scaled_v").alias("scaled"))


def normalize_metrics(spark: SparkSession, sf_dir: str, p: float = 1.0) -> DataFrame:
    """Each feature vector scaled to unit p-norm (1 or infinity); a zero vector stays zero."""
    vectors = with_feature_vector(host_metrics(spark, sf_dir))
    normalizer = Normalizer(inputCol="features", outputCol="normalized_v", p=p)
    return normalizer.transform(vectors).select("sample_id", as_array("normalized_v").alias("normalized"))


def pca_metrics(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Projections of uncentred F onto the top ``k`` principal components, with explained variance."""
    vectors = with_feature_vector(host_metrics(spark, sf_dir))
    model = PCA(k=k, inputCol="features", outputCol="pc").fit(vectors)
    explained = [float(x) for x in model.explainedVariance.toArray()]
    projected = model.transform(vectors).select("sample_id", as_array("pc").alias("pc"))
    return projected.select(
        "sample_id",
        *[F.col("pc")[i].alias(f"pc{i + 1}") for i in range(k)],
        *[F.lit(explained[i]).alias(f"explained{i + 1}") for i in range(k)],
    )


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Numeric columns to one vector column."""
    return VectorAssembler(inputCols=cols, outputCol=out).transform(df)


# Reference SQL (DuckDB dialect) -----------------------------------------------------

_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND CAST({c} AS VARCHAR) <> 'nan'" for c in FEATURES)

METRIC_FEATURE_TABLE_SQL = f"""
SELECT sample_id, [cpu_pct, mem_pct, iowait_pct, net_mbps, load_1m] AS features, latency_ms AS label
FROM host_metrics WHERE {_COMPLETE}
"""

SPARSE_METRIC_VECTORS_SQL = f"""
WITH f AS (SELECT sample_id, [cpu_pct, mem_pct, iowait_pct, net_mbps, load_1m] AS d
           FROM host_metrics WHERE {_COMPLETE})
SELECT sample_id, 5 AS size,
       [i - 1 FOR i IN range(1, 6) IF d[i] <> 0] AS indices,
       [d[i] FOR i IN range(1, 6) IF d[i] <> 0] AS "values",
       d AS dense
FROM f
"""

BUCKETIZE_NET_SQL = """
SELECT sample_id, net_mbps,
       CASE WHEN net_mbps < -0.5 THEN 0.0 WHEN net_mbps < 0 THEN 1.0
            WHEN net_mbps < 0.5 THEN 2.0 ELSE 3.0 END AS bucket
FROM host_metrics
"""

IMPUTE_METRICS_SQL = """
WITH m AS (
  SELECT quantile_disc(cpu_pct, 0.5) FILTER (WHERE cpu_pct IS NOT NULL AND CAST(cpu_pct AS VARCHAR) <> 'nan') AS cpu_med,
         quantile_disc(mem_pct, 0.5) FILTER (WHERE mem_pct IS NOT NULL AND CAST(mem_pct AS VARCHAR) <> 'nan') AS mem_med
  FROM host_metrics)
SELECT sample_id,
       CASE WHEN cpu_pct IS NULL OR CAST(cpu_pct AS VARCHAR) = 'nan' THEN cpu_med ELSE cpu_pct END AS cpu_pct,
       CASE WHEN mem_pct IS NULL OR CAST(mem_pct AS VARCHAR) = 'nan' THEN mem_med ELSE mem_pct END AS mem_pct
FROM host_metrics, m
"""

BINARIZE_IOWAIT_SQL = """
SELECT sample_id, CASE WHEN CAST(iowait_pct AS VARCHAR) <> 'nan' AND iowait_pct > 0.5 THEN 1.0 ELSE 0.0 END AS flag
FROM host_metrics
"""

_OS_LABELS = """
labels AS (SELECT os, CAST(row_number() OVER (ORDER BY count(*) DESC, os) - 1 AS DOUBLE) AS code
           FROM host_metrics WHERE os IS NOT NULL GROUP BY os),
n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM labels)
"""

INDEX_OS_SQL = "WITH " + _OS_LABELS + """
SELECT h.sample_id, h.os, coalesce(l.code, n.n) AS os_index
FROM host_metrics h LEFT JOIN labels l USING (os) CROSS JOIN n
"""

RESTORE_OS_SQL = "WITH " + _OS_LABELS + """
SELECT h.sample_id, coalesce(l.code, n.n) AS os_index, l.os AS restored
FROM host_metrics h LEFT JOIN labels l USING (os) CROSS JOIN n
"""

ONE_HOT_OS_SQL = "WITH " + _OS_LABELS + """
SELECT h.sample_id,
       [CASE WHEN i - 1 = l.code THEN 1.0 ELSE 0.0 END FOR i IN range(1, CAST(n.n AS BIGINT))] AS os_vec
FROM host_metrics h JOIN labels l USING (os) CROSS JOIN n
"""

CATEGORICAL_SLOTS_SQL = """
WITH m AS (SELECT * FROM host_metrics WHERE cpu_pct IS NOT NULL AND CAST(cpu_pct AS VARCHAR) <> 'nan'),
dc AS (SELECT datacenter, CAST(row_number() OVER (ORDER BY count(*) DESC, datacenter) - 1 AS DOUBLE) AS code
       FROM m GROUP BY datacenter),
v AS (SELECT 0 AS slot, dc.code AS value FROM m JOIN dc USING (datacenter)
      UNION ALL SELECT 1, CAST(floor(cpu_pct / 10) AS DOUBLE) FROM m
      UNION ALL SELECT 2, load_1m FROM m),
d AS (SELECT DISTINCT slot, value FROM v),
cat AS (SELECT slot FROM d GROUP BY slot HAVING count(*) <= 10)
SELECT slot, value,
       CAST(row_number() OVER (PARTITION BY slot ORDER BY value <> 0.0, value) - 1 AS INTEGER) AS code
FROM d JOIN cat USING (slot)
"""

STANDARDIZE_METRICS_SQL = f"""
WITH c AS (SELECT * FROM host_metrics WHERE {_COMPLETE}),
s AS (SELECT stddev_samp(cpu_pct) a, stddev_samp(mem_pct) b, stddev_samp(iowait_pct) c3,
             stddev_samp(net_mbps) d, stddev_samp(load_1m) e FROM c)
SELECT sample_id, [CASE WHEN a = 0 THEN 0.0 ELSE cpu_pct / a END,
                   CASE WHEN b = 0 THEN 0.0 ELSE mem_pct / b END,
                   CASE WHEN c3 = 0 THEN 0.0 ELSE iowait_pct / c3 END,
                   CASE WHEN d = 0 THEN 0.0 ELSE net_mbps / d END,
                   CASE WHEN e = 0 THEN 0.0 ELSE load_1m / e END] AS scaled
FROM c, s
"""

NORMALIZE_METRICS_SQL = f"""
WITH c AS (SELECT sample_id, [cpu_pct, mem_pct, iowait_pct, net_mbps, load_1m] AS f,
                  abs(cpu_pct) + abs(mem_pct) + abs(iowait_pct) + abs(net_mbps) + abs(load_1m) AS l1
           FROM host_metrics WHERE {_COMPLETE})
SELECT sample_id, CASE WHEN l1 = 0 THEN f ELSE [x / l1 FOR x IN f] END AS normalized FROM c
"""


# Feature files ------------------------------------------------------------------------

def labeled_points_table(spark: SparkSession, path: str) -> DataFrame:
    """``label,f1 f2 ...`` lines as (label, features array<double>)."""
    from fleetops.sources.files import read_labeled_points

    return read_labeled_points(spark, path)


def libsvm_table(spark: SparkSession, path: str, num_features: int = len(FEATURES)) -> DataFrame:
    """LIBSVM lines as (label, dense features array<double>); omitted entries are 0."""
    from fleetops.sources.files import read_libsvm

    return read_libsvm(spark, path, num_features).select("label", as_array("features").alias("features"))
