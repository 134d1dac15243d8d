"""Validate models and estimates against held-out labels or exact reference results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, sqrt

from musterbook.models import classifier
from musterbook.models.attrition import area_under_roc, attrition_model
from musterbook.models.funding_segments import unit_funding_segments
from musterbook.models.pay_equity import fit_least_squares, salary_equity_model
from musterbook.models.rank_from_name import rank_from_name_model
from musterbook.reports.estimates import (
    approx_positions_per_fund,
    approx_salary_quantiles,
)
from musterbook.sql_definitions import build_sql_definition
from tests.support import Warehouse, require_data_folder, run_sql, values


@pytest.fixture(params=["sf0.1", "scrambled"])
def source(request, scrambled):
    return (
        scrambled
        if request.param == "scrambled"
        else require_data_folder(request.param)
    )


def test_rank_model_accuracy_is_close_to_per_name_majority_baseline(spark, tmp_path):
    source = require_data_folder("sf0.01")
    predictions = rank_from_name_model(spark, source, str(tmp_path)).toPandas()
    slots = (
        run_sql(build_sql_definition("assignment_slots_long"), source)
        .to_pandas()
        .dropna(subset="fas_asgn_nm")
    )
    examples = slots.merge(predictions, validate="many_to_one")
    assert len(examples) == len(slots)

    labelled = examples[examples.groupby("cyear").fas_rnk_cd.transform("count") > 0]
    label = labelled.fas_rnk_cd.str[3].map({"1": 1, "2": 2, "3": 3, "4": 4}).fillna(0)
    majority_label = label.groupby(labelled.fas_asgn_nm.str.lower()).transform(
        lambda labels: labels.mode()[0]
    )
    accuracy = (labelled.predicted_rank == label)[labelled.held_out].mean()
    assert accuracy >= (majority_label == label)[labelled.held_out].mean() - 0.05
    assert spark.read.parquet(
        f"{tmp_path}/rank_model_accuracy"
    ).first().accuracy == pytest.approx(accuracy)


def test_rank_model_ignores_held_out_labels_and_unlabelled_years(spark, tmp_path):
    warehouse = Warehouse().add(
        "fas_assignment", pers_nbr=1, fas_asgn_nm_2="READER", fas_rnk_cd_2="FR03"
    )
    warehouse.add(
        "fas_assignment",
        pers_nbr=2,
        fas_asgn_nm_2="DEAN",
        fas_asgn_nm_3="",
        fas_rnk_cd_3="FR09",
    )
    for _ in range(20):
        warehouse.add(
            "fas_assignment", pers_nbr=5, fas_asgn_nm_2="Reader", fas_rnk_cd_2="FR01"
        )
        warehouse.add("fas_assignment", pers_nbr=3, fas_asgn_nm_4="reader", cyear=2011)
    predictions_df = rank_from_name_model(spark, warehouse.write(tmp_path))
    assert sorted(
        values(predictions_df, "fas_asgn_nm", "held_out", "predicted_rank").elements()
    ) == [
        ("", False, 0),
        ("DEAN", False, 0),
        ("READER", False, 3),
        ("Reader", True, 3),
        ("reader", False, 3),
    ]


def test_attrition_model_exceeds_auc_threshold_in_test_year(spark, tmp_path):
    scores = attrition_model(
        spark, require_data_folder("sf0.01"), str(tmp_path)
    ).toPandas()
    assert scores.risk.between(0, 1).all()
    test_set = scores[scores.split_name == "test"]
    departed_risks, retained_risks = (
        test_set.risk[test_set.departed == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(departed_risks[:, None] - retained_risks).mean() + 1) / 2
    assert auc > 0.65
    assert spark.read.parquet(
        f"{tmp_path}/attrition_model_test"
    ).first().area_under_roc == pytest.approx(auc)


def test_area_under_roc_is_exact_for_many_distinct_scores(spark):
    rng = np.random.default_rng(0)
    risks = rng.random(6000)
    departed = rng.random(6000) < risks
    rows = list(
        zip(risks.tolist(), departed.astype(int).tolist(), [1] * 6000, strict=True)
    )
    auc = (
        area_under_roc(
            spark.createDataFrame(rows, "risk double, label int, count bigint")
        )
        .first()
        .area_under_roc
    )
    assert auc == pytest.approx(
        (risks[departed, None] > risks[~departed]).mean(), abs=1e-12
    )


def test_unconverged_model_is_not_saved(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(classifier, "HOPELESS_ITERATIONS", 2)
    train_df = spark.sql(
        "VALUES (array('a'), 0, 9), (array('a', 'b'), 1, 5) AS examples (traits, label, count)"
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        classifier.train(train_df, 2, f"{tmp_path}/model", penalty=0.001)
    assert not (tmp_path / "model").exists()


def test_attrition_labels_require_following_year_extract(spark, tmp_path):
    warehouse = Warehouse()
    statuses = {
        1: {2015: "3", 2017: "3", 2018: "1"},
        2: {2017: "3", 2018: "0"},
        3: {2017: "3"},
        4: {2018: "3"},
    }
    for pers_nbr, status_by_year in statuses.items():
        for cyear, status in status_by_year.items():
            warehouse.add(
                "personnel_action", pers_nbr=pers_nbr, cyear=cyear, emp_status_cd=status
            )
    scored_df = attrition_model(spark, warehouse.write(tmp_path)).where(
        "risk BETWEEN 0 AND 1"
    )
    assert set(values(scored_df.drop("risk"))) == {
        (2015, 1, "train", None),
        (2017, 1, "test", 0),
        (2017, 2, "test", 1),
        (2017, 3, "test", 1),
        (2018, 4, "score", None),
    }


def test_salary_equity_matches_numpy(spark, source):
    faculty = run_sql(build_sql_definition("academic_detail"), source).to_pandas()
    faculty = faculty[(faculty.ranked_faculty == 1) & (faculty.sal_fte > 0)].dropna(
        subset=["age", "rpname"]
    )
    features = {
        "intercept": faculty.total,
        "female": faculty.gender == "F",
        "tenure_system": faculty.tenure_system,
        "professor": faculty.rpname == "Professor",
        "assoc_professor": faculty.rpname == "Assoc Professor",
        "asst_professor": faculty.rpname == "Asst Professor",
        "age": faculty.age,
        "year": faculty.cyear - 2011,
    }
    expected = np.linalg.lstsq(
        np.column_stack(list(features.values())), np.log(faculty.sal_fte)
    )[0]
    coefficients = salary_equity_model(spark, source).collect()
    assert [(row.term, row.observations) for row in coefficients] == [
        (term, len(faculty)) for term in features
    ]
    assert [row.coefficient for row in coefficients] == pytest.approx(
        expected, rel=1e-8
    )


@pytest.mark.parametrize(
    ("size", "second_term"),
    [(50, "1 - id * 0.1"), (50, "0.3"), (2, "id * id"), (0, "id * id")],
)
def test_least_squares_returns_null_coefficients_when_rank_deficient(
    spark, size, second_term
):
    fit_df = fit_least_squares(
        spark.range(size), sqrt("id"), {"first": col("id"), "second": expr(second_term)}
    )
    assert values(fit_df, "coefficient", "observations") == {(None, size): 3}


def test_segment_inertia_is_no_worse_than_largest_share_baseline(
    spark, source, tmp_path
):
    segments_df = unit_funding_segments(spark, source, str(tmp_path))
    orgs = segments_df.toPandas().set_index(["cyear", "org_cd_pay"]).sort_index()
    shares = orgs.drop(columns="segment")
    pay = (
        run_sql(build_sql_definition("fund_shares"), source)
        .to_pandas()
        .astype({"pymt_wage_typ_amt": float})
    )
    amounts = pay[pay.pymt_wage_typ_amt > 0].pivot_table(
        "pymt_wage_typ_amt", shares.index.names, "fund_typ", "sum", 0
    )
    assert shares.to_numpy() == pytest.approx(
        amounts.div(amounts.sum(axis=1), axis=0).to_numpy()
    )

    def compute_inertia(labels):
        return (
            ((shares - shares.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert set(orgs.segment) <= set(range(5))
    assert compute_inertia(orgs.segment) <= compute_inertia(
        shares.to_numpy().argmax(axis=1).clip(max=4)
    )
    profiles_df = spark.read.parquet(f"{tmp_path}/funding_segments")
    assert set(values(profiles_df, "segment", "size")) == set(
        orgs.segment.value_counts().items()
    )


def test_incremental_sketches_approximate_distinct_position_counts(
    spark, source, tmp_path
):
    approx_positions_per_fund(spark, source, str(tmp_path), years=range(2011, 2016))
    estimates = approx_positions_per_fund(
        spark, source, str(tmp_path), years=range(2016, 2021)
    ).toPandas()
    exact_counts = run_sql(
        """SELECT fund, cyear, count(*) AS row_count, count(DISTINCT pers_nbr) AS positions FROM cost_distribution
           WHERE lbr_dstr_tbl_typ = 'DIST' AND fund IS NOT NULL GROUP BY fund, ROLLUP (cyear)""",
        source,
    ).to_pandas()
    merged = estimates.merge(exact_counts)
    assert len(merged) == len(estimates) == len(exact_counts)
    assert (
        (merged.approx_positions - merged.positions).abs()
        <= np.maximum(2, 0.05 * merged.positions)
    ).all()


def test_salary_percentiles_are_within_rank_tolerance(spark, source):
    query = f"""SELECT cyear, pay_scale_grp_cd, list(anl_sal ORDER BY anl_sal) AS salaries
                    FROM ({build_sql_definition("census_salaries")}) WHERE anl_sal > 0 GROUP BY ALL"""
    reference_rows = run_sql(query, source).to_pylist()
    salaries_by_group = {
        (row["cyear"], row["pay_scale_grp_cd"]): row["salaries"]
        for row in reference_rows
    }
    estimates = approx_salary_quantiles(spark, source).collect()
    assert len(estimates) == len(salaries_by_group)
    for row in estimates:
        salaries = salaries_by_group[row.cyear, row.pay_scale_grp_cd]
        assert row.row_count == len(salaries)
        for percentile in (10, 50, 90, 99):
            target_rank, tolerance = (
                percentile / 100 * len(salaries),
                1 + len(salaries) / 200,
            )
            allowed = [
                salary
                for rank, salary in enumerate(salaries, start=1)
                if abs(rank - target_rank) <= tolerance
            ]
            assert row[f"p{percentile}"] in allowed
