"""Data quality reports for the features layer. All window functions here run over only a few aggregated rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import decimal_percent, decimal_ratio
from riskloom.operators.ordering import with_row_number
from riskloom.schemas.credit import DEPENDENTS, INCOME, LABEL, MISSING_FLAGS


def compute_label_distribution(features: DataFrame) -> DataFrame:
    """Return the row count and percentage for each label."""
    percent = decimal_percent(F.col("n"), F.sum("n").over(Window.partitionBy()))
    return with_row_number(_count_by(features, LABEL).withColumn("pct", percent), LABEL)


def count_by_split(features: DataFrame) -> DataFrame:
    """Count rows per split, ordered by split name."""
    return with_row_number(_count_by(features, "split"), "split")


def count_by_age_group(features: DataFrame) -> DataFrame:
    """Count rows per age group, largest first."""
    return with_row_number(_count_by(features, "age_group"), F.desc("n"), "age_group")


def compute_missing_rates(features: DataFrame) -> DataFrame:
    """Return the fractions of rows with imputed income and imputed dependents."""
    return features.agg(
        decimal_ratio(F.sum(MISSING_FLAGS[INCOME]), F.count("*")).alias(
            "miss_income_rate"
        ),
        decimal_ratio(F.sum(MISSING_FLAGS[DEPENDENTS]), F.count("*")).alias(
            "miss_dep_rate"
        ),
    )


def build_quality_reports(features: DataFrame) -> DataFrame:
    """Build all five reports in a single scan, as rows of ``report``, ``item``, ``n`` and ``measure``."""
    row_count = F.col("rows")
    label = F.col(LABEL).cast("string")

    def build_report_row(report: str, item: Column, n: Column = row_count) -> Column:
        return F.struct(F.lit(report).alias("report"), item.alias("item"), n.alias("n"))

    group_counts = features.groupBy("split", LABEL, "age_group").agg(
        F.count("*").alias("rows"),
        *(F.sum(flag).alias(flag) for flag in MISSING_FLAGS.values()),
    )
    report_rows = F.array(
        build_report_row("class_balance", label),
        build_report_row("split_sizes", F.col("split")),
        build_report_row("split_class_balance", F.concat_ws("/", "split", label)),
        build_report_row("age_distribution", F.col("age_group")),
        *(
            build_report_row("missing_rates", F.lit(column), F.col(flag))
            for column, flag in MISSING_FLAGS.items()
        ),
    )
    report = F.col("report")
    n = F.col("n")
    total = F.col("total")
    measure = F.when(report == "class_balance", decimal_percent(n, total))
    measure = measure.when(report == "missing_rates", decimal_ratio(n, total))
    return (
        group_counts.withColumn("total", F.sum(row_count).over(Window.partitionBy()))
        .select("total", F.inline(report_rows))
        .groupBy("report", "item", "total")
        .agg(F.sum(n).alias("n"))
        .select("report", "item", "n", measure.cast("decimal(7,4)").alias("measure"))
    )


def _count_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("n"))
