"""Readmissions, measures, cost and conditions broken down by payer, organization, condition and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.config import DAY_MICROS, DEFAULT, Settings
from carespark.functions.calendar import epoch_micros
from carespark.operators.checks import union_all
from carespark.operators.intervals import with_run_start
from carespark.plans.backtest import fit_readmission_model
from carespark.plans.measures import rate
from carespark.plans.readmissions import onset_by_group, readmitted_within
from carespark.plans.risk import complete_rows, risk_features
from carespark.plans.stays import unplanned_acute
from carespark.sources.code_lists import CHRONIC_CONDITION_CODES, CONDITION_GROUPS

PROPORTION, PER_1000 = "proportion", "per_1000"


def _of_encounter(rows: DataFrame, encounters: DataFrame, column: str) -> DataFrame:
    """Add a column of each row's encounter; repeated encounters add no rows."""
    return rows.join(encounters.select("encounter_id", column).dropDuplicates(["encounter_id"]), "encounter_id", "left")


def _named(rows: DataFrame, owners: DataFrame, key: str, name: str) -> DataFrame:
    """Add the name of a payer or organization; NULL when its id is unknown."""
    return rows.join(owners.select(F.col("id").alias(key), F.col("name").alias(name)), key, "left")


def _counted(flag: Column) -> list[Column]:
    return [F.count_if(flag).alias("numerator"), F.count(F.lit(1)).alias("denominator")]


def _proportion() -> Column:
    return rate(F.col("numerator"), F.col("denominator"), F.lit(PROPORTION))


def readmission_rate_by_organization(
    index: DataFrame, encounters: DataFrame, organizations: DataFrame, years: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Index stays, their unplanned readmissions and the rate, per admitting organization and discharge year."""
    stays = _of_encounter(index, encounters, "organization_id").withColumn("measurement_year", F.year("discharged_at"))
    rows = (
        stays.join(years, "measurement_year", "left_semi")
        .groupBy("organization_id", "measurement_year")
        .agg(*_counted(readmitted_within(settings)))
    )
    return _named(rows, organizations, "organization_id", "organization_name").select(
        "organization_id", "organization_name", "measurement_year", "numerator", "denominator", _proportion().alias("rate")
    )


def condition_prevalence_by_year(active: DataFrame, onsets: DataFrame, years: DataFrame) -> DataFrame:
    """Share of each year's active patients whose condition had begun, for every condition group."""
    begun = [F.count_if(F.year(f"_onset_{g}") <= F.col("measurement_year")).alias(g) for g in CONDITION_GROUPS]
    counts = (
        active.join(years, "measurement_year", "left_semi")
        .join(onset_by_group(onsets), "patient_id", "left")
        .groupBy("measurement_year")
        .agg(F.count(F.lit(1)).alias("denominator"), *begun)
    )
    groups = F.array(*[F.struct(F.lit(g).alias("condition_group"), F.col(g).alias("numerator")) for g in CONDITION_GROUPS])
    return counts.select("measurement_year", "denominator", F.inline(groups)).select(
        "measurement_year", "condition_group", "numerator", "denominator", _proportion().alias("rate")
    )


def stay_cost_summary(index: DataFrame, stays: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Claim cost of index stays and of the readmissions that followed them, by the index stays' discharge year.

    A readmission counts once per year, also when it follows two stays.
    """
    index = index.dropDuplicates(["encounter_id"]).withColumn("discharge_year", F.year("discharged_at").cast("int"))
    following = unplanned_acute(stays).dropDuplicates(["encounter_id"]).select(
        "patient_id", F.col("admitted_at").alias("next_unplanned_admitted_at"), F.col("encounter_id").alias("_id"), F.col("total_claim_cost").alias("_cost")
    )
    readmissions = (
        index.where(readmitted_within(settings))
        .select("patient_id", "next_unplanned_admitted_at", "discharge_year")
        .join(following, ["patient_id", "next_unplanned_admitted_at"])
        .select("discharge_year", "_id", "_cost")
        .distinct()
    )

    def summed(rows: DataFrame, cost: str, count: str, prefix: str) -> DataFrame:
        return rows.groupBy("discharge_year").agg(
            F.count(F.lit(1)).alias(count), F.sum(cost).alias(f"{prefix}_total"), F.avg(cost).alias(f"{prefix}_mean")
        )

    first = summed(index, "total_claim_cost", "index_stays", "index_cost")
    second = summed(readmissions, "_cost", "readmissions", "readmission_cost")
    return first.join(second, "discharge_year", "left").fillna(0, ["readmissions", "readmission_cost_total"])


def measure_trend_by_payer(
    mart: DataFrame,
    encounters: DataFrame,
    diabetes: DataFrame,
    a1c: DataFrame,
    hypertension: DataFrame,
    bp: DataFrame,
    years: DataFrame,
    payers: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """The five yearly measures for each payer's patients, stays and visits.

    A patient belongs to every payer of an encounter that started in the
    year; stays and emergency visits to the payer of their own encounter.
    """
    keys = ["measurement_year", "payer_id"]
    year = F.year("started_at").alias("measurement_year")
    per_patient = encounters.groupBy(year, "payer_id", "patient_id").agg(F.count_if(F.col("encounter_class") == "emergency").alias("_visits"))
    members = per_patient.drop("_visits")

    def of_cohort(cohort: DataFrame, readings: DataFrame) -> DataFrame:
        on = ["patient_id", "measurement_year"]
        return cohort.join(readings, on, "left").join(members, on).groupBy(*keys)

    stays = _of_encounter(mart, encounters, "payer_id").withColumn("measurement_year", F.col("discharge_year").cast("int"))
    diabetics = of_cohort(diabetes, a1c)
    controlled = (F.col("systolic") < settings.systolic_below) & (F.col("diastolic") < settings.diastolic_below)
    measures = {
        "readmission_30d_unplanned": stays.groupBy(*keys).agg(*_counted(F.col("readmitted_30d"))),
        "ed_visits_per_1000_patients": per_patient.groupBy(*keys).agg(F.sum("_visits").alias("numerator"), F.count(F.lit(1)).alias("denominator")),
        "hba1c_poor_control_gt9": diabetics.agg(*_counted(F.col("a1c").isNull() | (F.col("a1c") > settings.hba1c_poor_above))),
        "hba1c_control_lt8": diabetics.agg(*_counted(F.col("a1c") < settings.hba1c_controlled_below)),
        "bp_control_lt140_90": of_cohort(hypertension, bp).agg(*_counted(controlled)),
    }
    rows = union_all([df.select(F.lit(name).alias("measure_id"), *keys, "numerator", "denominator") for name, df in measures.items()])
    unit = F.when(F.col("measure_id") == "ed_visits_per_1000_patients", PER_1000).otherwise(PROPORTION)
    rows = rows.join(years, "measurement_year", "left_semi").withColumn("rate_unit", unit)
    return _named(rows, payers, "payer_id", "payer_name").select(
        "measure_id", "measurement_year", "payer_id", "payer_name", "numerator", "denominator",
        rate(F.col("numerator"), F.col("denominator"), F.col("rate_unit")).alias("rate"), "rate_unit",
    )


def risk_adjusted_readmissions(mart: DataFrame, encounters: DataFrame, organizations: DataFrame) -> DataFrame:
    """Each organization's readmissions beside the number to expect for its patients.

    Expected readmissions are the summed probabilities of a model fitted on
    all stays with equal weights, so over all organizations both totals agree.
    """
    rows = complete_rows(risk_features(mart))
    model = fit_readmission_model(rows, balanced=False)
    # Where nobody or everybody was readmitted, every stay has that probability.
    probability = model.probability(F.col("features")) if model else F.col("label")
    totals = (
        _of_encounter(rows.withColumn("_p", probability), encounters, "organization_id")
        .groupBy("organization_id")
        .agg(
            F.count(F.lit(1)).alias("index_stays"),
            F.count_if(F.col("label") == 1.0).alias("readmissions"),
            F.sum("_p").alias("expected_readmissions"),
        )
    )
    ratio = F.when(F.col("expected_readmissions") > 0, F.col("readmissions") / F.col("expected_readmissions"))
    return _named(totals, organizations, "organization_id", "organization_name").select(
        "organization_id", "organization_name", "index_stays", "readmissions", "expected_readmissions", ratio.alias("ratio")
    )


def medication_adherence(
    medications: DataFrame, ages: DataFrame, years: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """On what share of days medication for a chronic condition was covered, per patient and year.

    ``medications`` are typed records with their ``reason_code``.  Overlapping
    records are joined into runs first, so a day counts once.  The share runs
    from the year's first covered day to its end; 80% and more is adherent.
    """
    codes = F.create_map(*[F.lit(x) for pair in CHRONIC_CONDITION_CODES for x in pair])
    last = years.agg(F.make_date(F.max("measurement_year"), F.lit(12), F.lit(31)).alias("_last"))  # one row
    stop = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("stopped_at"))
    periods = (
        medications.where("patient_id IS NOT NULL AND started_at IS NOT NULL AND (stopped_at IS NULL OR stopped_at > started_at)")
        .where(F.col("reason_code").isin([c for c, _ in CHRONIC_CONDITION_CODES]))
        .join(F.broadcast(last))
        .select(
            "patient_id",
            F.element_at(codes, F.col("reason_code")).alias("condition_group"),
            F.to_date("started_at").cast("timestamp_ntz").alias("_from"),
            F.least(F.coalesce(F.to_date(stop), "_last"), "_last").cast("timestamp_ntz").alias("_to"),
        )
        .where("_from <= _to")
    )
    keys = ["patient_id", "condition_group"]
    runs = with_run_start(periods, keys, "_from", "_to", "_run", settings.time_bucket_days * DAY_MICROS)
    runs = runs.groupBy(*keys, F.to_date("_run").alias("_from")).agg(F.to_date(F.max("_to")).alias("_to"))
    per_year = runs.select("*", F.explode(F.sequence(F.year("_from"), F.year("_to"))).alias("measurement_year"))
    first = F.greatest("_from", F.make_date("measurement_year", F.lit(1), F.lit(1)))
    end = F.make_date("measurement_year", F.lit(12), F.lit(31))
    days = per_year.groupBy("measurement_year", *keys).agg(
        F.datediff(F.max(end), F.min(first)).alias("_span"), F.sum(F.datediff(F.least("_to", end), first) + 1).alias("covered_days")
    )
    known = ages.select("measurement_year", "patient_id").distinct().join(years, "measurement_year", "left_semi")
    treatment, covered = (F.col("_span") + 1).cast("int"), F.col("covered_days").cast("int")
    return days.join(known, ["measurement_year", "patient_id"], "left_semi").select(
        "measurement_year",
        *keys,
        treatment.alias("treatment_days"),
        covered.alias("covered_days"),
        (covered / treatment).alias("share_covered"),
        (covered * 5 >= treatment * 4).alias("adherent"),
    )


def readmission_free_curve(stays: DataFrame, patients: DataFrame, onsets: DataFrame, data_end: DataFrame) -> DataFrame:
    """Share of stays without an unplanned readmission by each day after discharge, for all and per condition.

    A stay is followed until the data end or the day of death is over.  It
    is at risk on a day if it is followed to that day's end and had no
    readmission before.  ``stays`` carry their next unplanned admission.
    """
    people = patients.groupBy("patient_id").agg(F.min("death_date").alias("death_date"))
    followed = (
        unplanned_acute(stays)
        .dropDuplicates(["encounter_id"])
        .join(people, "patient_id")
        .where("death_date IS NULL OR death_date > to_date(discharged_at)")
        .join(F.broadcast(data_end))  # one row
        .join(onset_by_group(onsets), "patient_id", "left")
    )
    discharged = epoch_micros("discharged_at")
    followed_until = F.least("data_end_at", F.date_add("death_date", 1).cast("timestamp_ntz"))
    last_day = F.floor((epoch_micros(followed_until) - discharged) / DAY_MICROS)
    readmitted_on = F.ceil((epoch_micros("next_unplanned_admitted_at") - discharged) / DAY_MICROS)
    has = [F.when(F.col(f"_onset_{g}") <= F.to_date("admitted_at"), F.lit(g)) for g in CONDITION_GROUPS]
    leaving = (
        followed.select(
            F.explode(F.array_compact(F.array(F.lit("all"), *has))).alias("condition_group"),
            F.least(last_day, readmitted_on).cast("int").alias("day"),
            F.coalesce(readmitted_on <= last_day, F.lit(False)).alias("_readmitted"),
        )
        .where("day >= 1")
        .groupBy("condition_group", "day")
        .agg(F.count(F.lit(1)).alias("_leaving"), F.count_if("_readmitted").alias("readmissions"))
    )
    longest = leaving.groupBy("condition_group").agg(F.max("day").alias("_longest"))
    days = longest.select("condition_group", F.explode(F.sequence(F.lit(1), "_longest")).alias("day"))
    # A group has one row per day after discharge, however many stays it has.
    group = Window.partitionBy("condition_group")
    at_risk = F.sum("_leaving").over(group.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0))
    free = F.product(1 - F.col("readmissions") / F.col("at_risk")).over(group.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return (
        days.join(leaving, ["condition_group", "day"], "left")
        .fillna(0)
        .withColumn("at_risk", at_risk)
        .select("condition_group", "day", "at_risk", "readmissions", free.alias("readmission_free"))
    )
