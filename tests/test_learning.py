"""Tests for the ML jobs on held-out leads. The company names used here are fictional."""

from __future__ import annotations

from unittest import mock

import pandas as pd
import pytest
from pyspark.sql import functions as F

from objectframe.jobs.leads import lead_account_match, lead_conversion_score
from objectframe.learning import name_matching
from objectframe.learning.conversion import ConversionModel
from objectframe.learning.name_matching import NameMatcher
from objectframe.operators.near import one_edit_pairs
from tests.support import assert_rows, rows

CUTOFF = "2024-07-01"


def read_holdout_leads(export_dir: str) -> pd.DataFrame:
    leads_pdf = pd.read_parquet(f"{export_dir}/leads.parquet")
    return leads_pdf[leads_pdf.CreatedDate >= CUTOFF]


def join_leads_with_results(export_dir: str, result_df) -> pd.DataFrame:
    leads_pdf = read_holdout_leads(export_dir)
    result_pdf = result_df.toPandas()
    assert sorted(result_pdf.Id) == sorted(leads_pdf.Id)
    return leads_pdf.merge(result_pdf, on="Id")


def test_conversion_scores_meet_auc_and_calibration_thresholds_on_holdout(
    spark, data_root
):
    export_dir = f"{data_root}/sf0.1"
    scored_pdf = join_leads_with_results(
        export_dir, lead_conversion_score(spark, export_dir)
    )
    assert scored_pdf.score.between(0, 1).all()
    scored_pdf = scored_pdf.dropna(subset="IsConverted")
    is_converted = scored_pdf.IsConverted.astype(bool)
    n_pos = is_converted.sum()
    n_neg = (~is_converted).sum()
    roc_auc = (
        scored_pdf.score.rank()[is_converted].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert roc_auc >= 0.70
    assert abs(scored_pdf.score.mean() - is_converted.mean()) <= 0.03


def test_account_matches_are_accurate_and_calibrated(spark, data_root):
    export_dir = f"{data_root}/sf0.1"
    matches_pdf = join_leads_with_results(
        export_dir, lead_account_match(spark, export_dir)
    )
    account_ids = pd.read_parquet(f"{export_dir}/accounts.parquet").Id
    assert matches_pdf.AccountId.dropna().isin(account_ids).all()
    labeled_pdf = matches_pdf[matches_pdf.ConvertedAccountId.isin(account_ids)]
    is_correct = labeled_pdf.AccountId == labeled_pdf.ConvertedAccountId
    assert is_correct.mean() >= 0.9
    assert abs(labeled_pdf.confidence.fillna(0).mean() - is_correct.mean()) <= 0.03
    assert is_correct[labeled_pdf.confidence > 0.9].mean() >= 0.97


@pytest.mark.parametrize("job", [lead_conversion_score, lead_account_match])
def test_holdout_labels_do_not_leak_into_predictions(spark, export, tmp_path, job):
    is_training = F.col("CreatedDate") < CUTOFF
    altered_labels = {
        "IsConverted": F.when(is_training, F.col("IsConverted")).otherwise(True),
        "ConvertedAccountId": F.when(is_training, F.col("ConvertedAccountId")),
    }
    leads_df = spark.read.parquet(f"{export}/leads.parquet")
    leads_df.withColumns(altered_labels).write.parquet(f"{tmp_path}/leads.parquet")
    (tmp_path / "accounts.parquet").symlink_to(f"{export}/accounts.parquet")
    assert_rows(job(spark, str(tmp_path)), rows(job(spark, export)))


def test_jobs_return_a_row_for_every_edge_case_lead(spark, awkward_export, large_data):
    scored_pdf = join_leads_with_results(
        awkward_export, lead_conversion_score(spark, awkward_export)
    )
    assert scored_pdf.score.between(0, 1).all()
    matches_pdf = join_leads_with_results(
        awkward_export, lead_account_match(spark, awkward_export)
    )
    assert matches_pdf.confidence.dropna().between(0, 1).all()
    assert matches_pdf.confidence.isna().equals(matches_pdf.AccountId.isna())
    assert matches_pdf.AccountId[matches_pdf.Company.isna()].isna().all()


@pytest.mark.parametrize(
    ("outcomes", "score"), [([], 0.5), ([False, False, None], 0.25)]
)
def test_score_falls_back_to_base_rate_when_a_class_is_missing(frame, outcomes, score):
    schema = "won boolean, source string, size int"
    train_df = frame(schema, *((outcome, "web", 1) for outcome in outcomes))
    model = ConversionModel.fit(train_df, "won", ["source"], ["size"])
    scored_df = frame(schema, (None, None, None)).select(model.score())
    assert rows(scored_df) == [(pytest.approx(score),)]


def test_matcher_learns_legal_suffixes_aliases_and_ambiguous_names(frame):
    names = [
        "Alder GmbH",
        "Birch GmbH",
        "Cedar GmbH",
        "Dogwood Works GmbH",
        "Elm",
        "Elm",
    ]
    examples = [
        ("alder", 0),
        ("BIRCH", 1),
        ("Cedar", 2),
        ("Big Red", 2),
        ("Elm", 5),
        ("x", 99),
    ]
    matcher = NameMatcher.fit(
        frame("id int, name string", *enumerate(names)),
        frame("typed string, id int", *examples),
    )
    expected = {
        "dogwood works": 3,
        "Dogwod Works": 3,
        "DogwoodWorks G.m.b.H.": 3,
        "big red": 2,
        "ELM GmbH": 5,
        "Zelkova": None,
        "GmbH": None,
        "?": None,
        None: None,
    }
    matches_df = matcher.suggest(frame("typed string", *zip(expected)), "typed")
    assert matcher.unreliable_words == ["gmbh"]
    assert_rows(matches_df.drop("confidence"), expected.items())


def test_matcher_works_without_training_examples(frame):
    matcher = NameMatcher.fit(
        frame("id int, name string", (1, "Alder")), frame("t string, id int")
    )
    matches_df = matcher.suggest(frame("typed string", ("ALDER",), ("Aldr",)), "typed")
    assert_rows(matches_df.drop("confidence"), [("ALDER", 1), ("Aldr", 1)])


def test_variants_of_misspelled_name_resolve_to_best_fuzzy_match(frame, large_data):
    names = ["Alder GmbH", "Birch GmbH", "Cedar GmbH", "Larch", "Larch", "Lurch"]
    matcher = NameMatcher.fit(
        frame("id int, name string", *enumerate(names)),
        frame("typed string, id int", ("alder", 0), ("birch", 1), ("cedar", 2)),
    )
    variants = ["Lorch" + " GmbH" * repeats for repeats in range(1, 40)]
    matches_df = matcher.suggest(frame("typed string", *zip(variants)), "typed")
    assert_rows(matches_df.drop("confidence"), [(variant, 5) for variant in variants])


def test_learned_stop_words_are_not_truncated(frame):
    names_df = frame(
        "id int, name string", *((n, f"firm{n} form{n % 250}") for n in range(750))
    )
    train_df = frame("typed string, id int", *((f"firm{n}", n) for n in range(750)))
    assert NameMatcher.fit(names_df, train_df).unreliable_words == sorted(
        f"form{n}" for n in range(250)
    )


def test_training_and_inference_share_one_fuzzy_search(frame):
    names_df = frame("id int, name string", (1, "Alder"))
    inference_df = frame("typed string", ("Aldr",))
    with mock.patch.object(
        name_matching, "one_edit_pairs", wraps=one_edit_pairs
    ) as search_spy:
        matcher = NameMatcher.fit(
            names_df, frame("t string, id int", ("Alde", 1)), upcoming=inference_df
        )
        assert_rows(
            matcher.suggest(inference_df, "typed").drop("confidence"), [("Aldr", 1)]
        )
    assert search_spy.call_count == 1
