"""Tests that compare the models with simple baselines on held-out data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from crashlake.analysis.duckdb_sql import GEOLOCATED_CRASHES, crash_totals_sql
from crashlake.datasets import CRASH, PEOPLE, read_raw
from crashlake.functions.duckdb_sql import integer, number, time
from crashlake.models import (
    forecast,
    injury_odds,
    injury_risk,
    segments,
    vehicle_type,
    zones,
)
from crashlake.session import create_small_dataframe
from tests.support.compare import collect_sorted, run_sql
from tests.support.tables import crash, make_dataframe, person, vehicle, write_tables


def undisputed(table, id_column):
    return f"(SELECT * FROM (SELECT DISTINCT * FROM {table}) QUALIFY count(*) OVER (PARTITION BY {id_column}) = 1)"


def query(sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns)


def area_under_roc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_injury_risk_is_calibrated_and_meets_crash_type_baseline_auc(
    lake, large_sample
):
    crashes_pdf = query(
        f"""
        SELECT crash_record_id, coalesce(first_crash_type, '?') AS kind, {integer("injuries_total")} > 0 AS hurt,
            {time("crash_date")} < '2023-07-01' AS earlier
        FROM {undisputed("crashes", "crash_record_id")} WHERE hurt IS NOT NULL AND earlier IS NOT NULL
        """,
        large_sample,
    )
    train_pdf = crashes_pdf[crashes_pdf.earlier]
    scored_pdf = injury_risk.injury_risk_model(
        lake.spark, large_sample, lake.root
    ).toPandas()
    holdout_pdf = crashes_pdf[~crashes_pdf.earlier].merge(
        scored_pdf, how="outer", validate="1:1"
    )
    baseline_scores = holdout_pdf.kind.map(
        train_pdf.groupby("kind").hurt.mean()
    ).fillna(train_pdf.hurt.mean())

    assert (holdout_pdf.hurt == holdout_pdf.injured).all()
    assert holdout_pdf.risk.between(0, 1).all()
    assert holdout_pdf.risk.mean() == pytest.approx(holdout_pdf.hurt.mean(), abs=0.02)
    assert (
        area_under_roc(holdout_pdf.risk, holdout_pdf.hurt)
        >= area_under_roc(baseline_scores, holdout_pdf.hurt) - 0.005
    )
    metrics = lake.report("injury_risk_quality").read().first()
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(holdout_pdf.risk, holdout_pdf.hurt), abs=0.001
    )


def test_injury_risk_learns_synthetic_signal_and_scores_edge_cases(lake, tmp_path):
    def make_labelled_crash(crash_id, crash_type, injured, **overrides):
        return crash(
            crash_id,
            first_crash_type=crash_type,
            injuries_total=str(int(injured)),
            **overrides,
        )

    train_records = [
        make_labelled_crash(f"a{n}", "HEAD ON", n % 10 < 8) for n in range(500)
    ]
    train_records += [
        make_labelled_crash(f"b{n}", "PARKED", n % 10 < 1) for n in range(500)
    ]
    holdout_records = [
        *[make_labelled_crash("head on", "HEAD ON", False)] * 2,
        make_labelled_crash("same, but hurt", " head on", True),
        make_labelled_crash("parked", "PARKED", True),
        make_labelled_crash(
            "unseen", "METEOR", False, crash_hour="5 PM", posted_speed_limit=None
        ),
        *(
            make_labelled_crash("disputed", crash_type, True)
            for crash_type in ("PARKED", None)
        ),
        crash("no label", injuries_total="n/a"),
    ]
    crashes = [
        *train_records,
        *(record | {"crash_date": "2023-07-01T00:00:00"} for record in holdout_records),
    ]
    scored_df = injury_risk.injury_risk_model(
        lake.spark, write_tables(tmp_path / "tables", crashes=crashes), lake.root
    )
    risks = {crash_id: risk for crash_id, _, risk in collect_sorted(scored_df)}

    assert list(risks) == ["head on", "parked", "same, but hurt", "unseen"]
    assert risks["head on"] == risks["same, but hurt"] == pytest.approx(0.8, abs=0.06)
    assert risks["parked"] == pytest.approx(0.1, abs=0.06)
    assert risks["parked"] < risks["unseen"] < risks["head on"]


def test_injury_risk_is_constant_for_single_class_training_data(lake, tmp_path):
    crashes = [
        crash("seen", injuries_total="0"),
        crash("new", injuries_total="2", crash_date="2023-07-01T00:00:00"),
    ]
    scored_df = injury_risk.injury_risk_model(
        lake.spark, write_tables(tmp_path / "tables", crashes=crashes), lake.root
    )
    assert collect_sorted(scored_df) == [("new", True, 0.25)]


def test_odds_ratios_minimise_regularised_loss_over_all_rows(spark, any_tables):
    people_pdf = query(
        f"""
        SELECT true AS intercept, safety_equipment = 'NOT USED' AS unprotected,
            person_type IN ('PEDESTRIAN', 'BICYCLE') AS vulnerable, person_type = 'PASSENGER' AS passenger,
            {number("age")} BETWEEN 65 AND 110 AS senior, sex = 'M' AS male,
            injury_classification != 'NO INJURY' AS hurt
        FROM people WHERE injury_classification IN ('NO INJURY', 'POSSIBLE', 'MINOR', 'INCAPACITATING', 'FATAL')
        """,
        any_tables,
    ).eq(True)
    terms_pdf = injury_odds.injury_odds_ratios(spark, any_tables).toPandas()
    design_matrix = people_pdf[terms_pdf.term].to_numpy(float)
    coefficients = np.log(terms_pdf.odds_ratio.to_numpy())
    errors = (
        1 / (1 + np.exp(-design_matrix @ coefficients)) - people_pdf.hurt.to_numpy()
    )
    gradient = design_matrix.T @ errors / len(people_pdf) + 0.0001 * coefficients * (
        terms_pdf.term != "intercept"
    )

    assert terms_pdf.person_count.tolist() == design_matrix.sum(axis=0).tolist()
    assert np.abs(gradient).max() < 1e-12


def test_odds_ratios_require_both_classes_and_handle_perfect_separation(spark):
    people = [person("p", None, None, sex="M", injury_classification="FATAL")]
    assert (
        injury_odds.compute_odds_ratios(make_dataframe(spark, PEOPLE, people)).count()
        == 0
    )
    people.append(person("q", None, None, injury_classification="NO INJURY"))
    ratios = {
        row.term: row.odds_ratio
        for row in injury_odds.compute_odds_ratios(
            make_dataframe(spark, PEOPLE, people)
        ).collect()
    }
    assert 1000 < ratios["male"] < 1e9
    assert ratios["senior"] == 1


def test_vehicle_type_accuracy_meets_mode_per_make_and_model_baseline(
    lake, large_sample
):
    _, units = run_sql(
        f"""
        SELECT crash_unit_id, make, model, nullif(vehicle_type, 'UNKNOWN/NA') AS kind,
            kind IS NOT NULL AND coalesce({time("crash_date")} < '2023-07-01', false)
        FROM {undisputed("vehicles", "crash_unit_id")}
        """,
        large_sample,
    )
    counts_by_model = defaultdict(Counter)
    overall_counts = Counter()
    for _, make, model, label, is_train in units:
        if is_train:
            counts_by_model[make, model][label] += 1
            overall_counts[label] += 1
    result = vehicle_type.impute_vehicle_type(
        lake.spark, large_sample, lake.root
    ).collect()
    predictions = {row.crash_unit_id: row.predicted_type for row in result}
    holdout_units = [
        (unit_id, (make, model), label)
        for unit_id, make, model, label, is_train in units
        if not is_train
    ]
    labelled_units = [
        (unit_id, model, label)
        for unit_id, model, label in holdout_units
        if label is not None
    ]
    accuracy = np.mean(
        [predictions[unit_id] == label for unit_id, _, label in labelled_units]
    )
    baseline_accuracy = np.mean(
        [
            counts_by_model.get(model, overall_counts).most_common(1)[0][0] == label
            for _, model, label in labelled_units
        ]
    )

    assert sorted(row.crash_unit_id for row in result) == sorted(
        unit_id for unit_id, _, _ in holdout_units
    )
    assert set(predictions.values()) <= set(overall_counts)
    assert accuracy >= baseline_accuracy - 0.01
    assert lake.report(
        "vehicle_type_accuracy"
    ).read().first().accuracy == pytest.approx(accuracy)


def test_vehicle_type_falls_back_to_coarser_group_for_unseen_vehicles(lake, tmp_path):
    holdout_fields = {"crash_date": "2024-01-01T00:00:00"}
    vehicles = [
        vehicle("1", None, None, make="A", model="X", vehicle_type="BUS"),
        *(
            vehicle(
                unit_id, None, None, make="B", vehicle_use="TAXI", vehicle_type="CAR"
            )
            for unit_id in "23"
        ),
        vehicle(
            "same make",
            None,
            None,
            make="A",
            model="NEW",
            vehicle_type="TRUCK",
            **holdout_fields,
        ),
        vehicle(
            "all new",
            None,
            None,
            make="Z",
            vehicle_use="FARM",
            vehicle_type="UNKNOWN/NA",
        ),
        *(
            vehicle("disputed", None, None, make=make, **holdout_fields)
            for make in "AB"
        ),
    ]
    data_dir = write_tables(tmp_path / "tables", vehicles=vehicles)
    predictions_df = vehicle_type.impute_vehicle_type(lake.spark, data_dir, lake.root)
    assert collect_sorted(predictions_df) == [
        ("all new", "UNKNOWN/NA", "CAR"),
        ("same make", "TRUCK", "BUS"),
    ]


def test_forecast_meets_weekday_mean_baseline_without_data_leakage(lake, large_sample):
    _, daily_totals = run_sql(
        crash_totals_sql(lighting="lighting_condition", day="CAST(moment AS DATE)"),
        large_sample,
    )
    counts = Counter(
        {
            (lighting, day): count
            for lighting, day, count, _ in daily_totals
            if lighting is not None
        }
    )
    holdout_start = max(day for _, day in counts) - timedelta(days=27)
    train_days = [holdout_start - timedelta(days=offset) for offset in range(1, 57)]

    def weekday_mean(lighting, day):
        return np.mean(
            [
                counts[lighting, train_day]
                for train_day in train_days
                if train_day.weekday() == day.weekday()
            ]
        )

    backtest_rows = collect_sorted(
        forecast.forecast_daily_crashes(lake.spark, large_sample, lake.root)
    )
    mae = np.mean(
        [abs(predicted - actual) for _, _, actual, predicted in backtest_rows]
    )
    assert len(backtest_rows) == 28 * len(
        {lighting for lighting, day in counts if day < holdout_start}
    )
    assert all(
        actual == counts[lighting, day] and predicted >= 0
        for lighting, day, actual, predicted in backtest_rows
    )
    assert mae <= 1.05 * np.mean(
        [
            abs(weekday_mean(lighting, day) - actual)
            for lighting, day, actual, _ in backtest_rows
        ]
    )
    assert lake.report(
        "forecast_error"
    ).read().first().mean_absolute_error == pytest.approx(mae)

    crashes_df = read_raw(lake.spark, large_sample, CRASH)
    extra_holdout_df = crashes_df.where(
        col("crash_date") >= str(holdout_start)
    ).withColumn("crash_record_id", lit("extra"))
    assert [
        row[3]
        for row in collect_sorted(
            forecast.backtest(crashes_df.union(extra_holdout_df), 28)
        )
    ] == [row[3] for row in backtest_rows]


def test_forecast_is_exact_for_pure_weekly_seasonality(spark):
    days = [date(2023, 1, 2) + timedelta(days=n) for n in range(63)]
    crashes = [
        crash(f"{day} {n}", crash_date=f"{day}T08:00:00", lighting_condition=lighting)
        for day in days
        for n in range(1 + day.weekday())
        for lighting in ("DUSK", "DUSK", "", None)
    ]
    crashes += [
        crash("too new", crash_date=f"{days[-1]}T08:00:00", lighting_condition="DAWN")
    ]
    crashes += [crash("undated", crash_date="soon", lighting_condition="DUSK")]
    backtest_rows = collect_sorted(
        forecast.backtest(make_dataframe(spark, CRASH, crashes), 28)
    )

    assert [row[:2] for row in backtest_rows] == [
        (lighting, day) for lighting in ("", "DUSK") for day in days[-28:]
    ]
    assert all(
        actual == 1 + day.weekday() == pytest.approx(predicted)
        for _, day, actual, predicted in backtest_rows
    )


def test_zone_clustering_converges_with_lower_inertia_than_grid_baseline(
    lake, any_tables
):
    points_pdf = query(
        f"SELECT DISTINCT ON (crash_record_id) crash_record_id, lat, lon FROM {GEOLOCATED_CRASHES} ORDER BY ALL",
        any_tables,
    )
    assignments_pdf = zones.crash_location_zones(
        lake.spark, any_tables, lake.root
    ).toPandas()
    zoned_pdf = points_pdf.merge(assignments_pdf, how="outer", validate="1:1")
    coordinates = zoned_pdf[["lat", "lon"]]
    centroids = np.array(
        [row[1:] for row in collect_sorted(lake.report("zone_centres").read())]
    )
    squared_distances = ((coordinates.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)

    def compute_inertia(groups):
        return (
            (
                (
                    coordinates
                    - coordinates.groupby(groups, observed=True).transform("mean")
                )
                ** 2
            )
            .to_numpy()
            .sum()
        )

    assert set(zoned_pdf.zone_no) == set(range(20))
    assert (squared_distances.argmin(axis=1) == zoned_pdf.zone_no).all()
    assert (
        zoned_pdf[["zone_latitude", "zone_longitude"]].to_numpy()
        == centroids[zoned_pdf.zone_no]
    ).all()
    assert (
        compute_inertia(zoned_pdf.zone_no)
        >= 0.995 * squared_distances.min(axis=1).sum()
    )
    assert squared_distances.min(axis=1).sum() <= compute_inertia(
        [pd.cut(zoned_pdf.lat, 4), pd.cut(zoned_pdf.lon, 5)]
    )


def test_outliers_do_not_produce_empty_zones(spark):
    dense_cluster = [
        (f"c{n}", 10 + n % 17 * 1e-9, 10 + n // 17 * 1e-9) for n in range(300)
    ]
    outliers = [(f"far {power}", 10 + 10.0**power, 10.0) for power in (-5, -3, -1, 1)]
    points_df = create_small_dataframe(
        spark,
        dense_cluster + outliers,
        "crash_record_id string, lat double, lon double",
    )
    zoned_df = zones.assign_zones(points_df, zones.fit_centroids(points_df, 20, seed=1))
    assert zoned_df.select("zone_no").distinct().count() == 20


def test_segments_recover_synthetic_profiles(lake, tmp_path):
    winter_profile = {
        "weather_condition": "SNOW",
        "roadway_surface_cond": "ICE",
        "posted_speed_limit": "55",
        "crash_hour": "2",
    }
    urban_profile = {
        "weather_condition": "clear ",
        "first_crash_type": "PEDESTRIAN",
        "injuries_total": "1",
        "crash_hour": "12",
    }
    data_dir = write_tables(
        tmp_path / "tables",
        crashes=[
            crash(
                f"c{n}",
                lighting_condition=("DUSK", None, "UNKNOWN")[n % 3],
                **(winter_profile if n < 30 else urban_profile),
            )
            for n in range(90)
        ],
        people=[
            person(f"p{n}", f"c{n}", None, person_type="PEDESTRIAN")
            for n in range(30, 90)
        ]
        * 2,
    )
    profiles_df = segments.crash_profile_segments(
        lake.spark, data_dir, lake.root, segments=2
    )
    winter_segment, urban_segment = profiles_df.orderBy("crash_count").collect()

    assert (winter_segment.crash_count, winter_segment.injury_crash_share) == (30, 0)
    assert (urban_segment.crash_count, urban_segment.injury_crash_share) == (60, 1)
    assert (
        "weather_condition=SNOW (100%, 3.0 times the usual)" in winter_segment.profile
    )
    assert "pedestrian or cyclist" in urban_segment.profile
    assert lake.report("crash_segments").read().count() == 90
