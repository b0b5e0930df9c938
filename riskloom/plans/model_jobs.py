"""Model jobs: k-fold boosted trees with three presets, baselines and grid search.

The rich feature table is built once per run, written under the checkpoint
folder and read back, so every fold and every preset reads files instead of
recomputing the joins (and survives a lost executor). Folds come from the
seeded hash assignment; each fold is a distributed MLlib fit, while only the
fold loop and round selection run on the Spark driver.

Outputs of a run (submission, out-of-fold predictions, AUC per fold and
round, importances) are written as tables under the output folder, in a
folder per preset and input, where dependent jobs find them.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.exprs import INF, non_finite_to_null, non_finite_to_null_sql, qcol
from riskloom.operators.folds import assign_folds
from riskloom.operators.metrics import binned_scores, roc_auc
from riskloom.operators.rollup import numeric_columns
from riskloom.operators.training import (
    FoldModel, fit_gbt_fold, importances, make_folds, pack, with_probability,
)
from riskloom.plans import feature_table as ft
from riskloom.plans.validation_jobs import TRAIN_SEED, TUNE_SEED, fold_auc_summary
from riskloom.session import (
    input_fingerprint, materialize, materialize_at, output_path, path_exists,
)
from riskloom.sources.tables import RAW_TABLES, Tables, table_path

KEY = "SK_ID_CURR"
LABEL = "TARGET"
N_FOLDS = 5
PATIENCE = 100


@dataclass(frozen=True)
class Preset:
    """A tuned boosted-tree setting: MLlib parameters, round budget, stopping rule."""

    name: str
    params: dict
    budget: int
    patience: int | None
    drop_infinite: bool


# Tuned settings carried over as MLlib parameters (step size, depth, row
# sampling, feature share, minimum gain, minimum rows per node).
PRESET_A = Preset("A", dict(stepSize=0.034825, maxDepth=5, subsamplingRate=0.890082,
                            featureSubsetStrategy="0.973973", minInfoGain=0.028509,
                            minInstancesPerNode=45),
                  budget=1000, patience=PATIENCE, drop_infinite=False)
PRESET_B = Preset("B", dict(stepSize=0.391955, maxDepth=6, subsamplingRate=0.853535,
                            featureSubsetStrategy="all", minInfoGain=0.000147),
                  budget=100, patience=None, drop_infinite=True)
PRESET_C = Preset("C", dict(maxDepth=4, featureSubsetStrategy="0.054457"),
                  budget=1000, patience=PATIENCE, drop_infinite=True)
PRESETS = {"A": PRESET_A, "B": PRESET_B, "C": PRESET_C}


@dataclass
class PreparedTable:
    """The rich feature table written once, with its feature list."""

    df: DataFrame
    features: list[str]
    path: str
    source: Tables
    clean: dict[str, str]

    @cached_property
    def infinite(self) -> list[str]:
        """Features holding an infinity, found by building the table once more when first asked for."""
        return infinite_feature_columns(self.source, self.clean)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _run_id(base: str) -> str:
    return hashlib.sha1(base.encode()).hexdigest()[:12]


def input_tag(spark: SparkSession, base: str) -> str:
    """Identifies the input tables' current files, so stored outputs match their inputs."""
    return input_fingerprint(spark, [table_path(base, t) for t in RAW_TABLES])


def infinite_feature_columns(t: Tables, clean: dict[str, str]) -> list[str]:
    """Features that hold +-infinity when x/0 is infinite, in the train or the test part.

    Every numeric feature is tested, in one aggregation.
    """
    inf_table = ft.build_full(t, on_zero="inf")
    candidates = numeric_columns(inf_table.df.select(*[qcol(c) for c in inf_table.feature_names]))
    if not candidates:
        return []
    row = inf_table.df.agg(*[F.max((F.abs(qcol(c).cast("double")) == F.lit(INF)).cast("int"))
                             .alias(f"i{k}") for k, c in enumerate(candidates)]).first()
    return [clean.get(c, c) for k, c in enumerate(candidates) if row[f"i{k}"] == 1]


def prepare_feature_table(spark: SparkSession, base: str) -> PreparedTable:
    """Build the rich table, write it once under cleaned names and list its features."""
    t = Tables(spark, base)
    table = ft.build_full(t)
    stored, path = materialize_at(table.cleaned(), "feature-table")
    features = [table.clean[c] for c in table.feature_names]
    return PreparedTable(stored, features, path, t, table.clean)


@dataclass
class KFoldResult:
    submission: DataFrame
    oof: DataFrame
    fold_auc: DataFrame
    importances: DataFrame
    top_features: DataFrame
    staged: DataFrame
    dropped: list[str]


def top_importances(imp: DataFrame, top: int = 30) -> DataFrame:
    """Per-fold rows of the ``top`` features by mean importance, ranked 1..top.

    Ranking runs over one row per feature (the feature count bounds it); the
    chosen names are then semi-joined back onto the per-fold rows.
    """
    means = imp.groupBy("feature").agg(F.avg("importance").alias("__mean"))
    ranked = means.select("feature", F.row_number().over(
        Window.orderBy(F.desc("__mean"), F.asc("feature"))).cast("int").alias("rank"))
    chosen = ranked.where(F.col("rank") <= top)
    return imp.join(F.broadcast(chosen), "feature", "inner").select(
        "feature", "fold", "importance", "rank")


def run_kfold(spark: SparkSession, prepared: PreparedTable, preset: Preset,
              folder: str, k: int = N_FOLDS, seed: int = TRAIN_SEED,
              budget: int | None = None, parallelism: int = N_FOLDS) -> KFoldResult:
    """Five-fold boosted trees on the prepared table; write and return every output.

    Folds are fitted concurrently from a small thread pool (each fit is its
    own set of distributed jobs), which keeps the cluster busy while one
    fold's driver-side steps run.
    """
    dropped = prepared.infinite if preset.drop_infinite else []
    features = [c for c in prepared.features if c not in set(dropped)]
    folds = make_folds(prepared.df, features, KEY, LABEL, k, seed)
    budget = budget or preset.budget

    def fit(fold: int) -> FoldModel:
        return fit_gbt_fold(folds, fold, LABEL, preset.params, budget, preset.patience, seed)

    with ThreadPoolExecutor(max_workers=min(k, parallelism)) as pool:
        fitted = list(pool.map(fit, range(1, k + 1)))
    save_fold_models(spark, fitted, prepared.path, folder)
    oofs, imps, staged = [], [], []
    for fm in fitted:
        held_out = folds.rows.where(F.col("fold") == fm.fold)
        oofs.append(with_probability(fm, held_out).select(KEY, "fold", "probability", qcol(LABEL).cast("int")))
        imps.append(importances(fm, spark))
        staged.append(spark.createDataFrame(
            [(fm.fold, r, a, r == fm.best) for r, a in fm.staged],
            "fold int, round int, auc double, best boolean"))
    union = _union
    oof = union(oofs)
    oof.write.mode("overwrite").parquet(f"{folder}/oof")
    oof = spark.read.parquet(f"{folder}/oof")
    submission = score_with_folds(fitted, prepared.df.where(qcol(LABEL).isNull())) \
        .withColumnRenamed("probability", LABEL)
    submission.write.mode("overwrite").option("header", True).csv(
        f"{folder}/submission")
    submission = spark.read.schema(f"{KEY} bigint, {LABEL} double").option("header", True) \
        .csv(f"{folder}/submission")
    per_fold = roc_auc(oof, LABEL, "probability", by=["fold"]).select(
        F.col("fold").cast("string").alias("scope"), "auc")
    pooled = roc_auc(oof, LABEL, "probability").select(F.lit("pooled").alias("scope"), "auc")
    fold_auc = per_fold.unionByName(pooled)
    fold_auc.write.mode("overwrite").parquet(f"{folder}/fold_auc")
    imp = union(imps)
    imp.write.mode("overwrite").parquet(f"{folder}/importances")
    imp = spark.read.parquet(f"{folder}/importances")
    top = top_importances(imp)
    top.write.mode("overwrite").parquet(f"{folder}/top_features")
    stages = union(staged)
    stages.write.mode("overwrite").parquet(f"{folder}/staged_auc")
    spark.createDataFrame([(c,) for c in dropped], "column_name string") \
        .write.mode("overwrite").parquet(f"{folder}/dropped_infinite")
    return KFoldResult(submission, oof, spark.read.parquet(f"{folder}/fold_auc"), imp,
                       spark.read.parquet(f"{folder}/top_features"),
                       spark.read.parquet(f"{folder}/staged_auc"), dropped)


def save_fold_models(spark: SparkSession, fitted: list[FoldModel], table_path: str,
                     folder: str) -> None:
    """Save each fold's model with its fill values and chosen round, and the table it used."""
    rows = []
    for fm in fitted:
        fm.model.write().overwrite().save(f"{folder}/models/fold={fm.fold}")
        rows += [(fm.fold, fm.best, i, name, float(value), table_path)
                 for i, (name, value) in enumerate(zip(fm.features, fm.fill))]
    spark.createDataFrame(rows, "fold int, best int, position int, feature string, fill double, "
                                "table_path string") \
        .write.mode("overwrite").parquet(f"{folder}/models/meta")


def load_fold_models(spark: SparkSession, folder: str) -> tuple[list[FoldModel], str]:
    """Fold models saved by :func:`save_fold_models`, and the feature table they scored."""
    meta = spark.read.parquet(f"{folder}/models/meta").orderBy("fold", "position").collect()
    out, table_path = [], None
    for fold in sorted({r["fold"] for r in meta}):
        rows = [r for r in meta if r["fold"] == fold]
        table_path = rows[0]["table_path"]
        model = GBTClassificationModel.load(f"{folder}/models/fold={fold}")
        out.append(FoldModel(fold, model, [r["feature"] for r in rows], [r["fill"] for r in rows],
                             rows[0]["best"]))
    return out, table_path


def score_with_folds(fitted: list[FoldModel], rows: DataFrame) -> DataFrame:
    """Mean class-1 probability of the fold models (each at its chosen round) per applicant."""
    scored = pack(rows, fitted[0].features, [KEY])
    for fm in fitted:
        scored = with_probability(fm, scored, f"__p{fm.fold}")
    total = reduce(lambda a, b: a + b, [F.col(f"__p{fm.fold}") for fm in fitted])
    return scored.groupBy(KEY).agg(F.avg(total / len(fitted)).alias("probability"))


def kfold_folder(spark: SparkSession, base: str, preset: str) -> str:
    """Output folder of a preset's run: one for each state of the input and each setting."""
    setting = hashlib.sha1(repr((PRESETS[preset], N_FOLDS, TRAIN_SEED)).encode()).hexdigest()[:8]
    return output_path(spark, f"kfold_gbt_preset_{preset.lower()}", f"{input_tag(spark, base)}-{setting}")


def stored_kfold(spark: SparkSession, folder: str) -> KFoldResult | None:
    """A finished run's outputs, if every one of them was written."""
    tables = ("submission", "oof", "fold_auc", "importances", "top_features", "staged_auc",
              "dropped_infinite")
    if not all(path_exists(spark, f"{folder}/{t}/_SUCCESS") for t in tables):
        return None
    def read(t: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{t}")

    submission = spark.read.schema(f"{KEY} bigint, {LABEL} double").option("header", True) \
        .csv(f"{folder}/submission")
    dropped = [r[0] for r in read("dropped_infinite").collect()]
    return KFoldResult(submission, read("oof"), read("fold_auc"), read("importances"),
                       read("top_features"), read("staged_auc"), dropped)


def kfold_gbt(spark: SparkSession, base: str, preset: str,
              prepared: PreparedTable | None = None, reuse: bool = True) -> KFoldResult:
    """Run one preset, or return the stored outputs of a finished run on the same inputs."""
    folder = kfold_folder(spark, base, preset)
    if reuse:
        stored = stored_kfold(spark, folder)
        if stored is not None:
            return stored
    prepared = prepared or prepare_feature_table(spark, base)
    return run_kfold(spark, prepared, PRESETS[preset], folder)


def kfold_gbt_preset_a(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold boosted trees with preset A; returns the averaged test probabilities."""
    return kfold_gbt(spark, base, "A", reuse=False).submission


def kfold_gbt_preset_b(spark: SparkSession, base: str) -> DataFrame:
    """Preset B after dropping infinite-valued features from train and test alike."""
    return kfold_gbt(spark, base, "B", reuse=False).submission


def kfold_gbt_preset_c(spark: SparkSession, base: str) -> DataFrame:
    """Preset C after dropping infinite-valued features, best round by held-out AUC."""
    return kfold_gbt(spark, base, "C", reuse=False).submission


def all_presets(spark: SparkSession, base: str, reuse: bool) -> dict[str, KFoldResult]:
    """Results of the three presets, fitted on one feature table; ``reuse`` takes finished runs as they are."""
    results = {}
    if reuse:
        stored = {name: stored_kfold(spark, kfold_folder(spark, base, name)) for name in PRESETS}
        results = {name: result for name, result in stored.items() if result is not None}
    missing = [name for name in PRESETS if name not in results]
    prepared = prepare_feature_table(spark, base) if missing else None
    for name in missing:
        results[name] = kfold_gbt(spark, base, name, prepared, reuse=False)
    return results


def train_all_and_submit(spark: SparkSession, base: str) -> DataFrame:
    """Build the feature table once, run the three presets, return all three submissions."""
    results = all_presets(spark, base, reuse=False)
    return _union([results[name].submission.select(F.lit(name).alias("model"), KEY, LABEL) for name in PRESETS])


def combine_models(oof: dict[str, DataFrame], tests: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Weigh several models' probabilities by what their out-of-fold ones say about the label.

    ``oof`` holds (key, fold, probability, label) and ``tests`` (key, label as probability)
    by model. Returns (key, fold, label, probability), each fold scored by a combiner fitted
    on the others, and (key, label as probability) of the test rows by one fitted on all.
    """
    names = sorted(oof)

    def side_by_side(frames: dict[str, DataFrame], keys: list[str], value: str) -> DataFrame:
        stacked = _union([frames[n].select(*keys, qcol(value).alias("p"), F.lit(n).alias("model")) for n in names])
        wide = stacked.groupBy(*keys).pivot("model", names).agg(F.avg("p"))
        return VectorAssembler(inputCols=names, outputCol="features").transform(wide)

    learned = materialize(side_by_side(oof, [KEY, "fold", LABEL], "probability"), "stacked")
    combiner = LogisticRegression(labelCol=LABEL, regParam=1e-4)
    probability = vector_to_array("probability")[1]
    folds = sorted(row["fold"] for row in learned.select("fold").distinct().collect())
    held_out = _union([combiner.fit(learned.where(F.col("fold") != fold))
                       .transform(learned.where(F.col("fold") == fold))
                       .select(KEY, "fold", LABEL, probability.alias("probability")) for fold in folds])
    scored = combiner.fit(learned).transform(side_by_side(tests, [KEY], LABEL))
    return held_out, scored.select(KEY, probability.alias(LABEL))


def stack_model_submissions(spark: SparkSession, base: str) -> DataFrame:
    """One submission from the three presets, weighted by a model over their out-of-fold probabilities.

    Also writes the combined out-of-fold probabilities and the pooled AUC of each model beside theirs.
    """
    results = all_presets(spark, base, reuse=True)
    held_out, submission = combine_models({n: r.oof for n, r in results.items()},
                                          {n: r.submission for n, r in results.items()})
    folder = output_path(spark, "stack_model_submissions", _run_id(base))
    held_out.write.mode("overwrite").parquet(f"{folder}/oof")
    scores = {"combined": spark.read.parquet(f"{folder}/oof"), **{n: r.oof for n, r in results.items()}}
    _union([roc_auc(rows, LABEL, "probability").select(F.lit(n).alias("model"), "auc") for n, rows in scores.items()]) \
        .write.mode("overwrite").parquet(f"{folder}/auc")
    submission.write.mode("overwrite").option("header", True).csv(f"{folder}/submission")
    return spark.read.schema(f"{KEY} bigint, {LABEL} double").option("header", True).csv(f"{folder}/submission")


def _stored_or_run(spark: SparkSession, base: str, preset: str, table: str) -> DataFrame:
    kfold_gbt(spark, base, preset)
    return spark.read.parquet(f"{kfold_folder(spark, base, preset)}/{table}")


def top_feature_importances(spark: SparkSession, base: str) -> DataFrame:
    """Per-fold importances of preset A's thirty features with the highest mean importance."""
    return _stored_or_run(spark, base, "A", "top_features")


def staged_auc_by_round(spark: SparkSession, base: str) -> DataFrame:
    """Held-out AUC after each boosting round per fold of preset A, with the chosen round."""
    return _stored_or_run(spark, base, "A", "staged_auc")


def approx_roc_auc_binned(spark: SparkSession, base: str, num_bins: int = 1000) -> DataFrame:
    """Out-of-fold AUC of preset A with scores cut into ``num_bins`` thresholds, beside the exact one.

    Binning at approximate quantiles is the fast evaluator default; the exact
    AUC is computed from the same predictions for comparison.
    """
    oof = _stored_or_run(spark, base, "A", "oof")
    scoped = oof.select(F.col("fold").cast("string").alias("scope"), LABEL, "probability") \
        .unionByName(oof.select(F.lit("pooled").alias("scope"), LABEL, "probability"))
    binned = binned_scores(scoped, "probability", num_bins, by=["scope"])
    approx = roc_auc(binned, LABEL, "probability", by=["scope"]).withColumnRenamed(
        "auc", "auc_binned")
    exact = roc_auc(scoped, LABEL, "probability", by=["scope"]).select(
        "scope", F.col("auc").alias("auc_exact"))
    return approx.join(exact, "scope", "inner").select(
        "scope", "n_pos", "n_neg", "auc_binned", "auc_exact")


# ---------------------------------------------------------------- linear baseline

def logistic_baseline_cv(spark: SparkSession, base: str, l1: float = 0.0,
                         l2: float = 0.01) -> DataFrame:
    """Stratified five-fold logistic regression on the rich table; out-of-fold probabilities.

    Imputation and standardisation are fitted on each training fold only.
    The elastic-net penalty ``l1 * |w| + l2 / 2 * |w|^2`` is expressed as
    MLlib's ``regParam`` and ``elasticNetParam``.
    """
    prepared = prepare_feature_table(spark, base)
    folds = make_folds(prepared.df, prepared.features, KEY, LABEL, N_FOLDS, TRAIN_SEED, stratify=LABEL)
    reg = l1 + l2
    mix = l1 / reg if reg > 0 else 0.0
    frames = []
    for fold in range(1, N_FOLDS + 1):
        tr = folds.train(fold).withColumnRenamed("features", "raw")
        va = folds.valid(fold).withColumnRenamed("features", "raw")
        scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                                withStd=True).fit(tr)
        lr = LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=reg,
                                elasticNetParam=mix, maxIter=100).fit(scaler.transform(tr))
        scored = lr.transform(scaler.transform(va))
        frames.append(scored.select(KEY, F.lit(fold).alias("fold"),
                                    vector_to_array("probability")[1].alias("probability"),
                                    qcol(LABEL).cast("int")))
    oof = reduce(lambda a, b: a.unionByName(b), frames)
    folder = output_path(spark, "logistic_baseline_cv", _run_id(base))
    oof.write.mode("overwrite").parquet(f"{folder}/oof")
    oof = spark.read.parquet(f"{folder}/oof")
    fold_auc_summary(oof, score="probability").write.mode("overwrite").parquet(f"{folder}/auc")
    return oof.select(KEY, "fold", "probability")


# ---------------------------------------------------------------- grid search

GRID_DEPTHS = (4, 5, 6)
GRID_BINS = (16, 32, 64)


def compact_model_input(spark: SparkSession, base: str) -> tuple[DataFrame, list[str], list[str]]:
    """The lean wide table written once, with its numeric and text feature columns."""
    wide = materialize(ft.build_compact(Tables(spark, base)), "compact-table")
    text = [f.name for f in wide.schema.fields if f.dataType.simpleString() == "string"]
    numeric = [c for c in wide.columns if c not in text and c not in (KEY, LABEL)]
    return wide, numeric, text


@dataclass
class CompactInput:
    """The lean table's labelled and test rows with a preparation fitted on labelled rows."""

    labelled: DataFrame
    test: DataFrame
    prep: object


def compact_vectors(spark: SparkSession, base: str, seed: int = TUNE_SEED) -> CompactInput:
    """Encode text columns and impute NULLs, fitted on labelled rows only.

    Text columns get frequency-ordered one-hot vectors (NULL and unseen values
    all zeros); numeric columns have non-finite values turned into NULL and
    are imputed with the labelled rows' means; everything is packed into one
    finite ``features`` vector.
    """
    wide, numeric, text = compact_model_input(spark, base)
    labelled = assign_folds(wide.where(qcol(LABEL).isNotNull()), KEY, N_FOLDS, seed)
    labelled = labelled.select("*", (F.col("fold") - 1).alias("fold0"),
                               qcol(LABEL).cast("double").alias("label"))
    test = wide.where(qcol(LABEL).isNull())
    known = labelled.selectExpr(*[f"count({non_finite_to_null_sql(c)}) AS n{i}"
                                  for i, c in enumerate(numeric)]).first()
    numeric = [c for i, c in enumerate(numeric) if known[f"n{i}"] > 0]
    # Values are indexed behind an equals sign, as MLlib refuses an empty string as a value's name.
    clean = [*[non_finite_to_null(c).alias(c) for c in numeric], *[F.concat(F.lit("="), qcol(c)).alias(c) for c in text]]
    labelled = labelled.select(KEY, "label", "fold0", *clean)
    test = test.select(KEY, *clean)
    idx = [f"{c}__idx" for c in text]
    vec = [f"{c}__vec" for c in text]
    imputed = [f"{c}__imp" for c in numeric]
    prep = Pipeline(stages=[
        StringIndexer(inputCols=text, outputCols=idx, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
        Imputer(inputCols=numeric, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed + vec, outputCol="features", handleInvalid="keep"),
    ]).fit(labelled)
    return CompactInput(labelled, test, prep)


def assemble_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """One finite feature vector per labelled applicant of the lean table, as an array."""
    data = compact_vectors(spark, base)
    return data.prep.transform(data.labelled).select(
        KEY, F.col("label").cast("int").alias(LABEL),
        vector_to_array("features").alias("FEATURES"))


def grid_rows(data: CompactInput) -> DataFrame:
    """The labelled vectors with their folds, written once for all fits.

    Read back from files, they have as many partitions as their size asks for, not one for each
    shuffle partition: a fit runs many short jobs over them.
    """
    return materialize(data.prep.transform(data.labelled).select(KEY, "label", "fold0", "features"), "grid-rows")


def _grid_search(spark: SparkSession, base: str, estimator, name: str) -> DataFrame:
    data = compact_vectors(spark, base)
    train = grid_rows(data)
    grid = (ParamGridBuilder().addGrid(estimator.maxDepth, list(GRID_DEPTHS))
            .addGrid(estimator.maxBins, list(GRID_BINS)).build())
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=N_FOLDS, foldCol="fold0", parallelism=3, seed=TUNE_SEED)
    model = cv.fit(train)
    folder = output_path(spark, name, _run_id(base))
    metrics = [(int(pm[estimator.maxDepth]), int(pm[estimator.maxBins]), float(m))
               for pm, m in zip(grid, model.avgMetrics)]
    best = max(range(len(metrics)), key=lambda i: (metrics[i][2], -i))
    spark.createDataFrame([(d, b, m, i == best) for i, (d, b, m) in enumerate(metrics)],
                          "maxDepth int, maxBins int, mean_auc double, best boolean") \
        .write.mode("overwrite").parquet(f"{folder}/grid")
    scored = model.bestModel.transform(data.prep.transform(data.test))
    flat = scored.select(KEY, vector_to_array("probability")[1].alias("probability"),
                         vector_to_array("rawPrediction")[1].alias("raw_score"))
    flat.write.mode("overwrite").parquet(f"{folder}/scored")
    return spark.read.parquet(f"{folder}/scored").select(KEY, "probability")


def grid_search_gbt(spark: SparkSession, base: str) -> DataFrame:
    """Depth x bins grid for 10-tree boosted trees by five-fold AUC; best refit scores test rows."""
    return _grid_search(spark, base, GBTClassifier(labelCol="label", maxIter=10, seed=TUNE_SEED),
                        "grid_search_gbt")


def grid_search_forest(spark: SparkSession, base: str) -> DataFrame:
    """The same grid for a 10-tree random forest."""
    return _grid_search(spark, base,
                        RandomForestClassifier(labelCol="label", numTrees=10, seed=TUNE_SEED),
                        "grid_search_forest")
