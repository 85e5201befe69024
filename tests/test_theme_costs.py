"""Fitting the theme model scans its input repeatedly, so feature vectors must be materialized."""

import pytest

from tests.support import Stop, make_statistics_row, make_input_df, stop
from trendlake.models import themes


def test_kmeans_fit_does_not_rehash_terms(spark, monkeypatch):
    fit_inputs = []
    monkeypatch.setattr(themes.KMeans, "fit", lambda _, df: stop(fit_inputs.append(df)))
    with pytest.raises(Stop):
        themes.theme_mixes(
            make_input_df(
                spark,
                "raw_statistics",
                [make_statistics_row(), make_statistics_row(video_id="b")],
            )
        )
    (features_df,) = fit_inputs
    assert features_df.count() == 2
    assert "UDF" not in features_df._jdf.queryExecution().executedPlan().toString()
