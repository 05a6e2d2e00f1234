"""Models on MLlib: feature coding, fitting, bagging and scoring.

A fitted model is a ``Bundle`` of one or more Spark ``PipelineModel``
members with weights; its class-1 probability is the weighted mean of the
members' probabilities and its class is 1 when that exceeds 0.5.  A single
model has one member, a k-fold bag has k equally weighted members, and a
blend has the members of several models with selection weights.  Models of a
label with several classes average the probabilities of all classes, those of a numeric label its predicted values.

Every member pipeline starts with stages that code
each categorical column with the training dictionary (unseen values -1,
null spelled 'None') and fills missing numeric features with training
medians, so scoring needs nothing but the saved pipeline and works the same
on batch and streaming input.  Codes are plain numbers to the trees.
"""

from __future__ import annotations

import math
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.feature import Bucketizer, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail import presets
from contrail.functions import missing_to_null, qcol, seeded_hash
from contrail.operators.encode import NULL_TEXT, category_dictionary, dictionary_entries
from contrail.operators.quantiles import exact_quantiles

LABEL_COL = "_label"
FEATURES_COL = "_features"
#: A numeric label with more different values, or with fractions, is a quantity and not a class.
MOST_NUMERIC_CLASSES = 20
#: Trees and regressions keep statistics for every class.
MOST_CLASSES = 1000
#: Rows that one task holds during a fit.  Forests keep draws and nodes of every tree with each row: 1.7 KB for 100 trees.
ROWS_PER_TASK = 200_000
#: Trees are fitted on passengers that differ; each of their tasks holds at least so many, if there are few, and at most so many.
_LEAST_PER_TASK = 10_000
_MOST_PER_TASK = 100_000
#: Members of a bag that are fitted at once.  Single fits leave cores idle between their many short jobs.
FITS_AT_ONCE = 3
#: Equal passengers are drawn for the trees of a forest in so many groups at most, so that hardly a tree lacks them all.
MOST_DRAWS = 5
#: Groups are not made smaller than this fraction of all passengers: a tree that lacks one of them hardly differs.
FINEST_DRAW = 1e-6
_TREES = (RandomForestClassifier, GBTClassifier, RandomForestRegressor, GBTRegressor)
_WEIGHT = "_weight"


@dataclass
class FeatureSpec:
    """What a model reads and predicts; ``classes`` are the label's values by code, unless it is coded as 0 and 1."""

    categorical: list[str] = field(default_factory=lambda: list(presets.CATEGORICAL_FEATURES))
    numeric: list[str] = field(default_factory=lambda: list(presets.NUMERIC_FEATURES))
    label: str = presets.LABEL
    problem_type: str = "binary"
    classes: list[str] = field(default_factory=list)

    @property
    def features(self) -> list[str]:
        return [c for c in presets.FEATURES if c in self.categorical + self.numeric] + [
            c for c in self.categorical + self.numeric if c not in presets.FEATURES]


def infer_spec(train: DataFrame, label: str, features: list[str]) -> FeatureSpec:
    """Features by type and the kind of problem that the label's values pose.

    Text is classified, numbers only if they are few and whole.  Two classes make
    a binary problem, more a multiclass one; other numbers are a regression.
    """
    def is_text(column: str) -> bool:
        return isinstance(train.schema[column].dataType, (T.StringType, T.BooleanType))

    spec = FeatureSpec([c for c in features if is_text(c)], [c for c in features if not is_text(c)], label)
    most = MOST_CLASSES if is_text(label) else MOST_NUMERIC_CLASSES
    known = train.where(qcol(label).isNotNull()).select(qcol(label).alias("value"))
    values = sorted(r["value"] for r in known.distinct().limit(most + 1).collect())
    if not is_text(label) and (len(values) > most or any(v != int(v) for v in values if v == v)):
        spec.problem_type = "regression"
        return spec
    if not 2 <= len(values) <= most:
        raise ValueError(f"{label} has {'more than ' * (len(values) > most)}{min(len(values), most)} classes")
    spec.problem_type = "binary" if len(values) == 2 else "multiclass"
    if values != [0, 1]:
        spec.classes = [r["text"] for r in train.sparkSession.createDataFrame(
            [(v,) for v in values], T.StructType([T.StructField("value", train.schema[label].dataType)])
        ).select("value", F.col("value").cast("string").alias("text")).orderBy("value").collect()]
    return spec


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def coding_stages(spec: FeatureSpec, codes: dict[str, dict[str, int]], fills: dict[str, float]) -> list[Transformer]:
    """Stages that make the numeric column ``_f_<name>`` of every feature (see module docstring).

    Categories are looked up in a hash table, so a dictionary may have any number of them.
    """
    texts = [f"coalesce(CAST({_ident(c)} AS STRING), '{NULL_TEXT}') AS {_ident('_t_' + c)}" for c in spec.categorical]
    for c in spec.numeric:
        x = f"CAST({_ident(c)} AS DOUBLE)"
        clean = f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"
        fill = fills.get(c)
        expr = clean if fill is None else f"coalesce({clean}, CAST({float(fill)!r} AS DOUBLE))"
        texts.append(f"{expr} AS {_ident('_f_' + c)}")
    stages: list[Transformer] = [SQLTransformer(statement=f"SELECT *, {', '.join(texts)} FROM __THIS__")]
    if spec.categorical:
        # Values are listed by code; an unseen one gets the number after the last, which becomes -1.
        values = [sorted(codes.get(c, {}), key=codes.get(c, {}).get) for c in spec.categorical]
        stages.append(StringIndexerModel.from_arrays_of_labels(
            values, [f"_t_{c}" for c in spec.categorical], [f"_i_{c}" for c in spec.categorical], handleInvalid="keep"))
        known = [f"CASE WHEN {_ident('_i_' + c)} < {len(v)} THEN {_ident('_i_' + c)} ELSE CAST(-1 AS DOUBLE) END"
                 f" AS {_ident('_f_' + c)}" for c, v in zip(spec.categorical, values)]
        stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(known)} FROM __THIS__"))
    return stages


def forest(trees: int = presets.FOREST_TREES, depth: int = presets.FOREST_MAX_DEPTH,
           min_split: int = presets.FOREST_MIN_SPLIT, seed: int = presets.FOREST_SEED,
           impurity: str = "gini", bootstrap: bool = True, max_bins: int = 32,
           memory_mb: int = 1024) -> RandomForestClassifier:
    """A random forest; a minimum split size of s rows maps to at least ceil(s / 2) rows per child.

    Node ids are cached between levels and ``memory_mb`` bounds the
    statistics gathered per pass, so more tree nodes are split per pass
    over the data; the fitted model does not depend on either setting.
    """
    return RandomForestClassifier(
        featuresCol=FEATURES_COL, labelCol=LABEL_COL, numTrees=trees, maxDepth=depth,
        minInstancesPerNode=max(1, math.ceil(min_split / 2)), seed=seed, impurity=impurity,
        featureSubsetStrategy="sqrt", bootstrap=bootstrap, maxBins=max_bins,
        cacheNodeIds=True, maxMemoryInMB=memory_mb)


def boosted_trees(iterations: int = 30, depth: int = 5, seed: int = presets.FOREST_SEED) -> GBTClassifier:
    return GBTClassifier(featuresCol=FEATURES_COL, labelCol=LABEL_COL, maxIter=iterations, maxDepth=depth, seed=seed,
                         cacheNodeIds=True, maxMemoryInMB=1024)


def forest_regressor(trees: int = 30, depth: int = 8, seed: int = presets.FOREST_SEED, bootstrap: bool = True) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol=FEATURES_COL, labelCol=LABEL_COL, numTrees=trees, maxDepth=depth,
                                 minInstancesPerNode=3, seed=seed, bootstrap=bootstrap, featureSubsetStrategy="onethird",
                                 cacheNodeIds=True, maxMemoryInMB=1024)


def boosted_regressor(iterations: int = 20, depth: int = 4, seed: int = presets.FOREST_SEED) -> GBTRegressor:
    return GBTRegressor(featuresCol=FEATURES_COL, labelCol=LABEL_COL, maxIter=iterations, maxDepth=depth, seed=seed,
                        cacheNodeIds=True, maxMemoryInMB=1024)


def linear(reg: float = 0.01) -> LinearRegression:
    return LinearRegression(featuresCol=FEATURES_COL, labelCol=LABEL_COL, regParam=reg)


def mean_answer(spec: FeatureSpec, answers: list[Column], weights: list[float]) -> Column:
    """The weighted mean of several models' answers to one row."""
    total = float(sum(weights))

    def mean(values: list[Column]) -> Column:
        terms = [v * F.lit(float(w) / total) for v, w in zip(values, weights)]
        return sum(terms[1:], terms[0])

    if spec.problem_type != "multiclass":
        return mean(answers)
    return F.array(*[mean([F.get(a, F.lit(k)) for a in answers]) for k in range(len(spec.classes))])


def decide(spec: FeatureSpec, answer: Column) -> Column:
    """The label's code, or the value of a numeric label, that follows from an answer; null without one."""
    if spec.problem_type == "regression":
        return answer
    if spec.problem_type == "binary":
        return (answer > F.lit(0.5)).cast("double")
    return (F.array_position(answer, F.array_max(answer)) - 1).cast("double")


def logistic(reg: float = 0.01, iterations: int = 100) -> LogisticRegression:
    return LogisticRegression(featuresCol=FEATURES_COL, labelCol=LABEL_COL, regParam=reg, maxIter=iterations)


@dataclass
class Bundle:
    """A scorable model: weighted members sharing one feature spec."""

    name: str
    model_type: str
    spec: FeatureSpec
    members: list[PipelineModel]
    weights: list[float]
    codes: dict[str, dict[str, int]]
    problem_type: str = "binary"
    eval_metric: str = "accuracy"
    parts: list[str] = field(default_factory=list)   # names of blended models, if a blend

    def probability(self, df: DataFrame, out: str = "p_satisfied") -> DataFrame:
        """Append the weighted mean answer of the members.

        That is the probability of class 1, of a multiclass label the array of
        all classes' probabilities, and of a numeric label its value.
        """
        cur = df
        keep = list(df.columns)
        names = []
        for i, m in enumerate(self.members):
            col = f"_p{i}"
            scored = m.transform(cur)
            if self.spec.problem_type == "regression":
                answer = F.col("prediction")
            else:
                answer = vector_to_array(F.col("probability"))
                answer = answer[1] if self.spec.problem_type == "binary" else answer
            cur = scored.select(*[qcol(c) for c in keep + names], answer.alias(col))
            names.append(col)
        # Filters can't cross an explode; below it, they would score every row once more.
        answer = mean_answer(self.spec, [F.col(n) for n in names], self.weights)
        return cur.select(*[qcol(c) for c in keep if c != out], F.explode(F.array(answer)).alias(out))

    def predict(self, df: DataFrame, out: str = "prediction", prob: str = "p_satisfied") -> DataFrame:
        """Append the answer and the predicted label: 0 or 1 (1 when above 0.5), the class's text, or the value."""
        scored = self.probability(df, prob)
        found = decide(self.spec, F.col(prob))
        if self.spec.classes:
            found = F.get(F.array(*[F.lit(c) for c in self.spec.classes]), found.cast("int"))
        elif self.spec.problem_type == "binary":
            found = found.cast("int")
        return scored.withColumn(out, found)


def training_fills(train: DataFrame, spec: FeatureSpec) -> dict[str, float]:
    """Exact training medians of the numeric features, used to fill missing values."""
    q = exact_quantiles(train, spec.numeric, [0.5])
    return {c: q.get((c, 0.5)) for c in spec.numeric}


def training_cuts(train: DataFrame, spec: FeatureSpec, bins: int = 32) -> dict[str, list[float]]:
    """Where trees may split each numeric feature: after each of its values if they are few, else at quantiles."""
    clean = train.select(*[missing_to_null(c, train.schema[c].dataType).cast("double").alias(c) for c in spec.numeric])
    if not spec.numeric:
        return {}
    about = clean.agg(*[F.approx_count_distinct(qcol(c)).alias(c) for c in spec.numeric]).first()
    few = [c for c in spec.numeric if about[c] <= 2 * bins]
    values = clean.agg(*[F.sort_array(F.collect_set(qcol(c))).alias(c) for c in few]).first() if few else {}
    cuts = {c: values[c][:-1] for c in few if len(values[c]) <= bins}
    many = [c for c in spec.numeric if c not in cuts]
    if many:
        found = exact_quantiles(clean, many, [k / bins for k in range(1, bins)], interpolate=False)
        cuts |= {c: sorted({v for (name, _), v in found.items() if name == c}) for c in many}
    return cuts


def _binning(spec: FeatureSpec, cuts: dict[str, list[float]]) -> list[Transformer]:
    """The stage that makes ``_b_<name>``, the number of cuts below the value, of every numeric feature."""
    if not spec.numeric:
        return []
    # Bins include their lower end, so a cut lies just above its value.
    ends = [[-math.inf, *(math.nextafter(v, math.inf) for v in cuts[c] or [0.0]), math.inf] for c in spec.numeric]
    return [Bucketizer(splitsArray=ends, inputCols=[f"_f_{c}" for c in spec.numeric],
                       outputCols=[f"_b_{c}" for c in spec.numeric], handleInvalid="keep")]


def _assembler(columns: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=columns, outputCol=FEATURES_COL, handleInvalid="keep")


def _merged(coded: DataFrame, columns: list[str], regression: bool, by: list[str] | None = None) -> DataFrame:
    """One row per passenger that trees can tell apart, weighted by how many there are.

    Classes stay apart, and so do the values of the columns ``by``.  Of a numeric label the mean is kept, which
    leads to the same splits and leaves.  Merged rows can be merged again.
    """
    weight = F.col(_WEIGHT) if _WEIGHT in coded.columns else F.lit(1.0)
    keys = [*columns, *(by or [])]
    if regression:
        return coded.where(F.col(LABEL_COL).isNotNull()).groupBy(*keys).agg(
            (F.sum(F.col(LABEL_COL) * weight) / F.sum(weight)).alias(LABEL_COL), F.sum(weight).alias(_WEIGHT))
    return coded.groupBy(*keys, LABEL_COL).agg(F.sum(weight).alias(_WEIGHT))


def _coded(rows: DataFrame, coding: list[Transformer], columns: list[str]) -> DataFrame:
    coded = PipelineModel(coding).transform(rows)
    for c in columns:
        # Bins are marked as categories, which trees would split without regard to their order.
        coded = coded.withMetadata(c, {})
    return coded


def _fit_trees(merged: DataFrame, estimator, coding: list[Transformer], columns: list[str], label: dict) -> PipelineModel:
    """Fit trees on merged rows, so that time and memory follow the different passengers and not all rows."""
    merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, total = merged.agg(F.count("*"), F.sum(_WEIGHT)).first()
        drawn = merged
        if total and estimator.hasParam("bootstrap") and estimator.getOrDefault("bootstrap"):
            weight = F.col(_WEIGHT)
            draws = F.ceil(F.least(weight, F.lit(MOST_DRAWS), weight / F.lit(FINEST_DRAW * total))).cast("int")
            n = merged.agg(F.sum(draws)).first()[0]
            drawn = merged.select(*columns, LABEL_COL, (weight / draws).alias(_WEIGHT),
                                  F.explode(F.sequence(F.lit(1), draws)).alias("_draw")).drop("_draw")
        tasks = max(math.ceil(n / _MOST_PER_TASK), min(8, math.ceil(n / _LEAST_PER_TASK)), 1)
        # Draws follow the order of rows, so it is fixed.
        dealt = drawn.repartition(tasks, *columns).sortWithinPartitions(*columns, LABEL_COL)
        least = estimator.getMinInstancesPerNode()
        weighted = estimator.copy({estimator.weightCol: _WEIGHT})
        if (total or 0) >= 2 * least:
            # Nodes need so many passengers, not so many different ones.
            weighted = weighted.copy({estimator.minInstancesPerNode: 1, estimator.minWeightFractionPerNode: (least - 0.5) / total})
        assembler = _assembler(columns)
        if label:
            dealt = dealt.withMetadata(LABEL_COL, label)
        return PipelineModel([*coding, assembler, weighted.fit(assembler.transform(dealt))])
    finally:
        merged.unpersist()


def label_value(spec: FeatureSpec) -> Column:
    """The label as a number: its code, or its value; null if it is missing or no known class."""
    if not spec.classes:
        return qcol(spec.label).cast("double")
    place = F.array_position(F.array(*[F.lit(c) for c in spec.classes]), qcol(spec.label).cast("string"))
    return F.when(place > 0, place - 1).cast("double")


def with_label(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    if not spec.classes:
        return df.withColumn(LABEL_COL, label_value(spec))
    # Names all classes, so that a model knows those missing from its fold.
    known = {"ml_attr": {"type": "nominal", "name": LABEL_COL, "vals": spec.classes}}
    return df.withColumn(LABEL_COL, label_value(spec)).withMetadata(LABEL_COL, known)


def evenly_dealt(rows: DataFrame, most: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` in partitions of about ``most`` at most; left as they are if none has more.

    Files are read in parts of equal bytes, and as survey rows are only a few bytes long,
    the parts of a large table hold far more rows than a task can fit.
    """
    sizes = rows.groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n"))
    total, largest, parts = sizes.agg(F.sum("n"), F.max("n"), F.count("*")).first()
    if (largest or 0) <= most:
        return rows
    return rows.repartition(max(parts, math.ceil(total / most)))


def _tree_columns(spec: FeatureSpec) -> list[str]:
    return [f"_f_{c}" for c in spec.categorical] + [f"_b_{c}" for c in spec.numeric]


@dataclass
class FitResult:
    bundle: Bundle
    fit_seconds: float


def fit_model(train: DataFrame, estimator, name: str, model_type: str, spec: FeatureSpec | None = None,
              codes: dict | None = None, fills: dict | None = None, eval_metric: str = "accuracy",
              cuts: dict | None = None) -> FitResult:
    """Fit one pipeline on ``train`` (dictionary, medians and cuts of trees from ``train`` unless given)."""
    spec = spec or FeatureSpec()
    if codes is None:
        codes = dictionary_entries(category_dictionary(train, spec.categorical))
    if fills is None:
        fills = training_fills(train, spec)
    start = time.monotonic()
    rows = with_label(evenly_dealt(train), spec)
    coding = coding_stages(spec, codes, fills)
    texts = [f"_f_{c}" for c in spec.categorical]
    if isinstance(estimator, _TREES):
        coding += _binning(spec, training_cuts(train, spec, estimator.getMaxBins()) if cuts is None else cuts)
        columns = _tree_columns(spec)
        merged = _merged(_coded(rows, coding, columns), columns, spec.problem_type == "regression")
        model = _fit_trees(merged, estimator, coding, columns, rows.schema[LABEL_COL].metadata)
    else:
        model = Pipeline(stages=[*coding, _assembler(texts + [f"_f_{c}" for c in spec.numeric]), estimator]).fit(rows)
    elapsed = time.monotonic() - start
    return FitResult(Bundle(name, model_type, spec, [model], [1.0], codes, spec.problem_type, eval_metric), elapsed)


def fold_of(id_column: str, k: int, seed: int):
    """Seeded fold number 0..k-1 of a row id (independent of partitioning)."""
    return F.pmod(seeded_hash(qcol(id_column), seed=seed, stream=7), F.lit(k)).cast("int")


class Folds:
    """Training rows dealt to ``k`` folds, and what the fits on them share.  Use it in a ``with`` block, which frees them.

    The dictionary, medians and cuts come from all rows, so that all members code features alike.
    """

    def __init__(self, train: DataFrame, spec: FeatureSpec, k: int = 5, seed: int = 42, id_column: str = presets.ID):
        self.spec, self.k, self.id_column = spec, k, id_column
        self.codes = dictionary_entries(category_dictionary(train, spec.categorical))
        self.fills, self.cuts = training_fills(train, spec), training_cuts(train, spec)
        self.rows = train.withColumn("fold", fold_of(id_column, k, seed)).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def merged(self) -> DataFrame:
        """Equal passengers of each fold as one row: all that trees need, read once for all of them."""
        coded = _coded(with_label(self.rows, self.spec), self._coding(), _tree_columns(self.spec))
        found = _merged(coded, _tree_columns(self.spec), self.spec.problem_type == "regression", ["fold"])
        return found.persist(StorageLevel.MEMORY_AND_DISK)

    def _coding(self) -> list[Transformer]:
        return coding_stages(self.spec, self.codes, self.fills) + _binning(self.spec, self.cuts)

    def fit_without(self, fold: int, estimator) -> PipelineModel:
        """The estimator's model of all rows outside a fold."""
        others = F.col("fold") != fold
        if isinstance(estimator, _TREES):
            columns = _tree_columns(self.spec)
            merged = _merged(self.merged.where(others), columns, self.spec.problem_type == "regression")
            label = with_label(self.rows, self.spec).schema[LABEL_COL].metadata
            return _fit_trees(merged, estimator, self._coding(), columns, label)
        fit = fit_model(self.rows.where(others), estimator, "", "", self.spec, self.codes, self.fills)
        return fit.bundle.members[0]

    def __enter__(self) -> Folds:
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()
        if "merged" in self.__dict__:
            self.merged.unpersist()


def fit_bagged(train: DataFrame, make_estimator, name: str, model_type: str, k: int = 5, seed: int = 42,
               id_column: str = presets.ID, spec: FeatureSpec | None = None, eval_metric: str = "accuracy",
               folds: Folds | None = None) -> tuple[FitResult, DataFrame]:
    """k-fold bag: member j is fitted on rows outside fold j and scores fold j.

    Returns the bag and a (ID, fold, p_oof) table of out-of-fold answers.
    Several bags of the same rows can share their ``folds``.
    """
    if folds is None:
        with Folds(train, spec or FeatureSpec(), k, seed, id_column) as own:
            return fit_bagged(train, make_estimator, name, model_type, eval_metric=eval_metric, folds=own)
    spec, start = folds.spec, time.monotonic()
    if isinstance(make_estimator(0), _TREES):
        folds.merged.count()   # stored before the members share it
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        fit_without = inheritable_thread_target(folds.rows.sparkSession)(folds.fit_without)
        fits = [pool.submit(fit_without, j, make_estimator(j)) for j in range(folds.k)]
        members = [fit.result() for fit in fits]
    seconds = time.monotonic() - start
    oof = None
    for j, member in enumerate(members):
        bundle = Bundle(name, model_type, spec, [member], [1.0], folds.codes, spec.problem_type, eval_metric)
        held = bundle.probability(folds.rows.where(F.col("fold") == j), "p_oof").select(qcol(folds.id_column), "fold", "p_oof")
        oof = held if oof is None else oof.unionByName(held)
    # Cut lineage so the out-of-fold table survives without the cached input.
    oof = oof.checkpoint(eager=True)
    bag = Bundle(name, model_type, spec, members, [1.0] * folds.k, folds.codes, spec.problem_type, eval_metric)
    return FitResult(bag, seconds), oof
