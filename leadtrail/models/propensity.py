"""Enrollment propensity model based on form answers known by the end of a prospect's first day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
    to_date,
    when,
)

from leadtrail.errors import NotConvergedError
from leadtrail.functions.numbers import flag
from leadtrail.functions.text import letters_only, normalize_name
from leadtrail.functions.times import date_literal
from leadtrail.identity.clusters import email_identifier, phone_identifier
from leadtrail.operators.enrollments import prospect_dates
from leadtrail.operators.filters import filter_not_null
from leadtrail.operators.joins import lookup_join, union_all
from leadtrail.plans.report_plan import ReportPlan
from leadtrail.scratch import materialize, new_scratch_dir
from leadtrail.settings import DEFAULTS, Settings
from leadtrail.sources.feeds import Source
from leadtrail.storage.versions import VersionedFolder

# Prospects are scored this long after creation. Later touches are excluded from the features.
SCORING_DELAY = timedelta(hours=24)
# Answers are free text, so they are hashed into this many features.
FEATURES = 4096
# L2 penalty on the summed loss, so its effect decreases as the training set grows.
PRIOR_STRENGTH = 10.0
MAX_ITERATIONS = 1000


def enrollment_propensity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on prospects created before ``settings.score_from`` and score the rest.

    The logistic regression model is saved to ``output_dir`` and reloaded for scoring.
    """
    prospects = materialize(
        build_prospect_features(ReportPlan.open(spark, source, settings))
    )
    is_training = to_date("created_at") < date_literal(settings.score_from)
    model_store = VersionedFolder(
        spark, output_dir or new_scratch_dir(spark, "propensity")
    )
    with model_store.new_version("model") as model_path:
        fit_propensity(prospects.where(is_training)).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(_with_features(prospects.where(~is_training)))
    # Round away floating-point noise that depends on task completion order.
    score = F.round(vector_to_array("probability")[1], 6)
    return scored.select("prospect_id", "created_at", "enrolled", score.alias("score"))


def fit_propensity(training_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts ``enrolled`` from ``answers``.

    Prospects with the same label and answers are collapsed into one weighted example. One
    featureless example per label is added so that the fit is defined for any input.
    """
    empty_examples = training_df.sparkSession.range(2, numPartitions=1).select(
        "id", array()
    )
    examples = materialize(
        training_df.select("enrolled", "answers")
        .union(empty_examples)
        .groupBy("enrolled", "answers")
        .count()
    )
    (total_weight,) = examples.agg(F.sum("count")).first()
    regression = LogisticRegression(
        labelCol="enrolled",
        weightCol="count",
        regParam=PRIOR_STRENGTH / total_weight,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-5,
    )
    model = regression.fit(_with_features(examples))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise NotConvergedError(
            f"the regression still moves after {MAX_ITERATIONS} steps"
        )
    return model


def build_prospect_features(plan: ReportPlan) -> DataFrame:
    """Return each prospect's ``created_at``, ``enrolled`` label and hashed ``answers``.

    Only answers known by scoring time are included. Touches match prospects on a shared contact.
    They are pre-aggregated to the earliest time per contact and answer, so even a widely shared
    placeholder contact joins to each prospect only once.
    """
    contact_columns = ["prospect_email", "mx_alternate_email_id", "phone"]
    crm = materialize(
        filter_not_null(plan.feeds["crm"], "prospect_id")
        .groupBy("prospect_id", *contact_columns)
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("lead_created_on", "mx_enrolled_on_date")
            )
        )
    )
    prospects = filter_not_null(prospect_dates(crm), "created_at")
    contacts = _get_prospect_contacts(
        lookup_join(crm, prospects, ["prospect_id"]), plan.settings
    )
    eligible_answers = F.filter(
        "answers", lambda answer: answer.since <= col("created_at") + SCORING_DELAY
    )
    prospect_answers = lookup_join(
        contacts, _get_earliest_answers(plan), ["contact"]
    ).select(*prospects.columns, explode(eligible_answers["answer"]).alias("answer"))
    return (
        union_all([prospects, prospect_answers])
        .groupBy(
            "prospect_id",
            "created_at",
            flag(isnotnull("enrolled_at")).alias("enrolled"),
        )
        .agg(sort_array(collect_set("answer")).alias("answers"))
    )


def _get_prospect_contacts(records: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per prospect and ``contact``, with the prospect's dates."""
    identifiers = array(
        email_identifier("prospect_email"),
        email_identifier("mx_alternate_email_id"),
        phone_identifier("phone", settings),
    )
    contacts = filter_not_null(
        records.withColumn("contact", explode(identifiers)), "contact"
    )
    return contacts.select(
        "prospect_id", "created_at", "enrolled_at", "contact"
    ).distinct()


def _get_earliest_answers(plan: ReportPlan) -> DataFrame:
    """Return up to ``FEATURES`` distinct ``answers`` per ``contact``, with first-seen times."""
    identifiers = array(
        email_identifier("raw_email"), phone_identifier("raw_phone", plan.settings)
    )
    contact_answers = (
        plan.touch_log.withColumn("answers", _hash_answers())
        .select("touched_at", "answers", explode(identifiers).alias("contact"))
        .withColumn("answer", explode("answers"))
    )
    return (
        filter_not_null(contact_answers, "contact", "answer")
        .groupBy("contact", "answer")
        .agg(F.min("touched_at").alias("since"))
        .groupBy("contact")
        .agg(collect_list(struct("answer", "since")).alias("answers"))
    )


def _hash_answers() -> Column:
    """Hash each of a touch's answers to a feature index below ``FEATURES``, or null if missing."""
    answers = {
        "channel": col("channel"),
        "paid": col("is_paid"),
        "qualified": when(col("is_qualified") == 1, True),
        "form": when(col("channel") != "signup", col("form")),
        "expertise": letters_only("expertise"),
        "experience": normalize_name("experience"),
        "role": letters_only("role"),
    }
    hashes = (
        when(value.isNotNull(), pmod(F.hash(lit(question), value), FEATURES))
        for question, value in answers.items()
    )
    return array(*hashes)


def _with_features(prospects: DataFrame) -> DataFrame:
    vocabulary = list(map(str, range(FEATURES)))
    encoder = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="slots", outputCol="features"
    )
    return encoder.transform(
        prospects.withColumn("slots", col("answers").cast("array<string>"))
    )
