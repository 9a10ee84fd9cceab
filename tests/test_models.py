"""Tests for the models: holdout predictions, baseline comparisons, and small or unusual datasets."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendmart.models import queries
from spendmart.models.fares import PRICED_RIDES, train_and_evaluate_fare_model
from spendmart.models.forecast import FORECASTS, forecast_spending, publish_forecast
from spendmart.models.objections import SCORED_RIDES, train_and_evaluate_objection_model
from spendmart.models.peer_groups import peer_groups
from spendmart.sources.files import read_input
from tests.support.compare import (
    SQL_DEFINITIONS,
    assert_same_rows,
    collect_sorted,
    run_sql,
)
from tests.support.rows import expense, ride, table

CUTOFF = queries.TRAINING_CUTOFF
LATER_RIDES = (
    f"FROM ({SQL_DEFINITIONS['distinct_rides']}) WHERE data_inicio >= '{CUTOFF}'"
)


def override_later_ride_values(raw_rides_df, **overrides):
    is_holdout = F.col("data_inicio").cast("date") >= CUTOFF
    return raw_rides_df.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def test_every_holdout_ride_has_finite_predicted_fare(spark, data_dir):
    predictions_df = queries.predict_ride_fare(spark, data_dir)
    sql = f"SELECT base_origem, qru_corrida, data_inicio, km_total, valor_corrida {LATER_RIDES} AND valor_corrida > 0"
    assert_same_rows(
        predictions_df.drop("predicted_cost"), run_sql(sql, data_dir).fetchall()
    )
    assert all(0 <= row.predicted_cost < math.inf for row in predictions_df.collect())


def test_fare_model_beats_flat_tariff_baseline_without_label_leakage(
    spark, sample_dir, warehouse
):
    raw_df = read_input(spark, sample_dir, "raw_rides")
    evaluation = train_and_evaluate_fare_model(raw_df, warehouse, CUTOFF)
    predictions_df = warehouse.read(PRICED_RIDES)
    errors = [
        abs(row.predicted_cost - float(row.cost)) for row in predictions_df.collect()
    ]
    assert evaluation.model == pytest.approx(np.median(errors), rel=0.01)
    assert evaluation.model < evaluation.baseline / 2

    train_and_evaluate_fare_model(
        override_later_ride_values(
            raw_df, valor_corrida=F.col("valor_corrida") * 3
        ).repartition(5),
        warehouse,
        CUTOFF,
    )
    assert collect_sorted(warehouse.read(PRICED_RIDES).drop("cost")) == collect_sorted(
        predictions_df.drop("cost")
    )


@pytest.mark.parametrize(
    ("earlier", "predicted"), [([], None), ([ride()], pytest.approx(20, abs=0.01))]
)
def test_fare_is_predicted_for_unseen_base_when_training_data_exists(
    spark, warehouse, earlier, predicted
):
    holdout_ride = ride(
        base_origem="NEW", data_abertura=None, data_inicio="2022-08-06 23:00"
    )
    train_and_evaluate_fare_model(
        table(spark, "raw_rides", [*earlier, holdout_ride]), warehouse, CUTOFF
    )
    assert collect_sorted(warehouse.read(PRICED_RIDES), "predicted_cost") == [
        (predicted,)
    ]


def test_every_holdout_ride_has_objection_score(spark, data_dir):
    scored_df = queries.predict_contested_rides(spark, data_dir)
    contested_expr = r"ifnull(regexp_matches(conteste_info, '[^ \t\r\n]'), false)"
    sql = (
        f"SELECT base_origem, qru_corrida, data_inicio, {contested_expr} {LATER_RIDES}"
    )
    assert_same_rows(scored_df.drop("score"), run_sql(sql, data_dir).fetchall())
    assert all(0 <= row.score <= 1 for row in scored_df.collect())


def test_objection_model_beats_address_baseline_without_label_leakage(
    spark, sample_dir, warehouse
):
    raw_df = read_input(spark, sample_dir, "raw_rides")
    evaluation = train_and_evaluate_objection_model(raw_df, warehouse, CUTOFF)
    scored_df = warehouse.read(SCORED_RIDES)
    is_contested, scores = map(
        np.array, zip(*collect_sorted(scored_df, "contested", "score"))
    )
    pairwise_signs = np.sign(scores[is_contested][:, None] - scores[~is_contested])
    assert evaluation.model == pytest.approx((pairwise_signs.mean() + 1) / 2)
    assert evaluation.model > evaluation.baseline

    fake_objection = F.concat(
        F.lit("made up"), F.coalesce("conteste_info", F.lit("none"))
    )
    train_and_evaluate_objection_model(
        override_later_ride_values(raw_df, conteste_info=fake_objection).repartition(5),
        warehouse,
        CUTOFF,
    )
    assert collect_sorted(
        warehouse.read(SCORED_RIDES).drop("contested")
    ) == collect_sorted(scored_df.drop("contested"))


def test_peer_groups_converge_with_exact_centroid_distances(spark, data_dir):
    sql = f"""
        SELECT cost_center, id_elemento_despesa_nade AS element, sum(va_custo)
        FROM ({SQL_DEFINITIONS["placed_expense_lines"]})
        WHERE va_custo > 0 AND cost_center IS NOT NULL AND element IS NOT NULL GROUP BY ALL
    """
    spend = Counter({row[:2]: row[2] for row in run_sql(sql, data_dir).fetchall()})
    rows = collect_sorted(queries.cluster_cost_centers(spark, data_dir))
    assert [row[0] for row in rows] == sorted({cost_center for cost_center, _ in spend})

    elements = sorted({element for _, element in spend})
    profiles = np.array(
        [
            [float(spend[cost_center, element] / total) for element in elements]
            for cost_center, total, *_ in rows
        ]
    )
    labels = np.array([row[3] for row in rows])
    assert len(set(labels)) == min(5, len(np.unique(profiles, axis=0)))
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    for profile, (cost_center, total, top_element, label, distance) in zip(
        profiles, rows
    ):
        assert total == sum(spend[cost_center, element] for element in elements)
        assert top_element == elements[profile.argmax()]
        assert distance == pytest.approx(
            np.linalg.norm(profile - centroids[label]), abs=1e-9
        )
        assert (
            distance
            <= min(
                np.linalg.norm(profile - centroid) for centroid in centroids.values()
            )
            + 1e-9
        )


def test_peer_groups_do_not_depend_on_partitioning(spark, sample_dir):
    raw_df = read_input(spark, sample_dir, "raw_expenses")
    original, repartitioned = (
        collect_sorted(peer_groups(df), "cost_center", "cluster")
        for df in (raw_df, raw_df.repartition(7))
    )
    assert original == repartitioned


def test_cost_centers_with_equal_spend_proportions_share_cluster(spark):
    amounts = {"small": ("0.10", "0.20"), "large": ("700", "1400"), "other": ("5", "1")}
    lines = [
        expense(cost_center, id_elemento_despesa_nade=element, va_custo=amount)
        for cost_center, element_amounts in amounts.items()
        for element, amount in zip("ab", element_amounts)
    ]
    clusters_df = peer_groups(table(spark, "raw_expenses", lines))
    large, other, small = collect_sorted(
        clusters_df, "cost_center", "cluster", "distance"
    )
    assert large[1:] == small[1:] != other[1:]
    assert large[2] == 0


def create_raw_expenses(spark, amounts: dict[str, dict[int, int]]):
    lines = [
        expense(
            cost_center, id_elemento_despesa_nade=str(element), va_custo=str(amount)
        )
        for cost_center, element_amounts in amounts.items()
        for element, amount in element_amounts.items()
    ]
    return table(spark, "raw_expenses", lines)


@pytest.mark.parametrize("centres", [1, 4, 6])
def test_few_cost_centers_with_many_elements_get_separate_clusters_up_to_limit(
    spark, centres
):
    amounts = {
        f"c{n}": {element: 1 + element * n for element in range(15)}
        for n in range(centres)
    }
    labels = [
        label
        for (label,) in collect_sorted(
            peer_groups(create_raw_expenses(spark, amounts)), "cluster"
        )
    ]
    assert len(labels) == centres and set(labels) == set(range(min(centres, 5)))


def test_clustering_separates_high_dimensional_profiles(spark):
    amounts = {
        f"c{n}": {5000 + n % 5: 10_000} | dict.fromkeys(range(n * 60, n * 60 + 60), 1)
        for n in range(25)
    }
    rows = collect_sorted(
        peer_groups(create_raw_expenses(spark, amounts)), "cost_center", "cluster"
    )
    profiles = np.array(
        [
            [amounts[cost_center].get(element, 0) for element in range(5005)]
            for cost_center, _ in rows
        ]
    )
    labels = np.array([label for _, label in rows])
    distances = [
        np.linalg.norm(profiles - profiles[labels == label].mean(axis=0), axis=1)
        for label in range(5)
    ]
    assert (
        np.bincount(labels).tolist() == [5] * 5
        and (np.argmin(distances, axis=0) == labels).all()
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("spendmart.models.peer_groups.SETTLED_SHARE", 1.1)
    with pytest.raises(RuntimeError, match="settled"):
        peer_groups(create_raw_expenses(spark, {"only": {1: 1}}))


def test_forecast_uses_history_older_than_two_years(spark):
    def run_forecast(oldest_cost: str) -> list[tuple]:
        costs = {2019: oldest_cost, 2020: "100", 2021: "100"}
        lines = [
            expense(an_referencia=year, me_referencia=10, va_custo=cost)
            for year, cost in costs.items()
        ]
        return collect_sorted(
            forecast_spending(
                table(spark, "raw_expenses", lines), (2022, 9), horizon=1
            ),
            "forecast",
        )

    assert run_forecast("100") == [(100,)] < run_forecast("50")


def test_every_organisation_with_history_has_three_forecasts(spark, data_dir):
    sql = """
        SELECT co_siorg_n04, 2022, month,
            ifnull(sum(va_custo) FILTER (an_referencia = 2022 AND me_referencia = month), 0)
        FROM (SELECT *, unnest([10, 11, 12]) AS month FROM raw_expenses)
        WHERE va_custo > 0 AND me_referencia BETWEEN 1 AND 12 AND co_siorg_n04 <> '-9'
        GROUP BY co_siorg_n04, month HAVING min(an_referencia::BIGINT * 100 + me_referencia) <= 202209
    """
    forecasts_df = queries.forecast_monthly_expenses(spark, data_dir)
    assert_same_rows(forecasts_df.drop("forecast"), run_sql(sql, data_dir).fetchall())
    assert all(0 <= row.forecast < math.inf for row in forecasts_df.collect())


def test_forecast_beats_yearly_mean_baseline_without_data_leakage(
    spark, sample_dir, warehouse
):
    raw_df = read_input(spark, sample_dir, "raw_expenses")
    evaluation = publish_forecast(raw_df, warehouse, (2022, 9))
    assert evaluation.model < evaluation.baseline
    train_only_forecasts_df = forecast_spending(
        raw_df.filter("an_referencia * 100 + me_referencia <= 202209"), (2022, 9)
    )
    assert collect_sorted(train_only_forecasts_df.drop("actual")) == collect_sorted(
        warehouse.read(FORECASTS).drop("actual")
    )
