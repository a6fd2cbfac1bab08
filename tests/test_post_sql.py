"""Post and channel reports against their DuckDB SQL."""

from __future__ import annotations

import pytest
from landed import data_dir
from oracle import assert_same

from crawlscope.plans import jobs
from crawlscope.plans import post_sql as S

CASES = [
    (jobs.track_hashtags, S.TRACK_HASHTAGS_SQL),
    (jobs.drop_reposts, S.DROP_REPOSTS_SQL),
    (jobs.kept_posts, S.KEPT_POSTS_SQL),
    (jobs.hashtag_hits, S.HASHTAG_HITS_SQL),
    (jobs.top_posting_users, S.TOP_POSTING_USERS_SQL),
    (jobs.user_second_moment, S.USER_SECOND_MOMENT_SQL),
    (jobs.duplicate_posts, S.DUPLICATE_POSTS_SQL),
    (jobs.sample_users, S.SAMPLE_USERS_SQL),
    (jobs.surprise_number, S.SURPRISE_NUMBER_SQL),
    (jobs.stream_counters, S.STREAM_COUNTERS_SQL),
    (jobs.surprise_series, S.SURPRISE_SERIES_SQL),
    (jobs.posts_per_hour_by_tag, S.POSTS_PER_HOUR_BY_TAG_SQL),
    (jobs.decode_metrics, S.DECODE_METRICS_SQL),
    (jobs.latest_metrics, S.LATEST_METRICS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), d, sql)
