"""Deterministic sampling, train/test splits and class weights."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from harvestlens.functions.draws import SEED, uniform
from harvestlens.functions.numeric import ratio
from harvestlens.operators.ordering import with_position
from harvestlens.schema import RISK_CLASSES
from harvestlens.workspace import compute_task_count

IS_LABELED = f"coalesce(risk_label IN {RISK_CLASSES}, false)"
TEST_FRACTION = 0.2


def filter_labeled_rows(df: DataFrame) -> DataFrame:
    return df.filter(f"risk_label IN {RISK_CLASSES}")


def count_by_class(df: DataFrame) -> dict[int, int]:
    """Return the row count of each risk class present, ordered by class."""
    return dict(sorted(filter_labeled_rows(df).groupBy("risk_label").count().collect()))


def map_class_values(values: Mapping[int, int], column: str = "risk_label") -> Column:
    """Map the class label in `column` to its entry in `values`, defaulting to 0."""
    return expr(
        f"array({', '.join(f'{values.get(label, 0)}L' for label in RISK_CLASSES)})[{column}]"
    )


def with_class_row_index(
    labeled_df: DataFrame,
    class_counts: Mapping[int, int],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row index per class, using counts from `count_by_class`. A class can span many partitions."""
    offsets = {
        label: sum(count for other, count in class_counts.items() if other < label)
        for label in class_counts
    }
    return with_position(labeled_df, ["risk_label", *order_by], output_col).withColumn(
        output_col, col(output_col) - map_class_values(offsets)
    )


def sample_rows(df: DataFrame, size: int, key: str, seed: int = SEED) -> DataFrame:
    """Uniformly sample exactly `size` rows by their unique `key`, or return all rows if there are fewer."""
    return df.orderBy(uniform("sample", seed, key), key).limit(size)


def allocate_test_counts(
    class_counts: Mapping[int, int], test_fraction: float = TEST_FRACTION
) -> dict[int, int]:
    """Allocate test rows to classes by the largest remainder method, rounding the total test size up."""
    total = sum(class_counts.values())
    test_size = math.ceil(total * Fraction(str(test_fraction)))
    test_counts = {
        label: test_size * count // total for label, count in class_counts.items()
    }
    by_remainder = sorted(
        class_counts,
        key=lambda label: (-(test_size * class_counts[label] % total), label),
    )
    for label in by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def stratified_split(
    df: DataFrame,
    key: str = "sample_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each labeled row to the train or test `subset`, and add the exact test row count for its class."""
    class_counts = count_by_class(df)
    randomized_df = filter_labeled_rows(df).withColumn(
        "_draw", uniform("split", seed, key)
    )
    return (
        with_class_row_index(randomized_df, class_counts, ["_draw", key], "_place")
        .withColumn(
            "class_test_rows",
            map_class_values(allocate_test_counts(class_counts, test_fraction)),
        )
        .selectExpr(
            *df.columns,
            "IF(_place < class_test_rows, 'test', 'train') AS subset",
            "class_test_rows",
        )
    )


def held_out(split_df: DataFrame, key: str = "sample_id") -> DataFrame:
    """Return the test rows, repartitioned to remove the partition skew left by the split."""
    test_df = split_df.filter("subset = 'test'")
    return test_df.repartition(
        compute_task_count(split_df.sparkSession, test_df.count()), key
    )


def with_class_weights(
    labeled_df: DataFrame, class_counts: Mapping[int, int]
) -> DataFrame:
    """Add `class_rows` and a `class_weight` that gives every class in `class_counts` the same total weight."""
    weight = ratio(
        f"{sum(class_counts.values())}L", f"{len(class_counts)} * class_rows"
    )
    return labeled_df.withColumn(
        "class_rows", map_class_values(class_counts)
    ).withColumn("class_weight", weight)
