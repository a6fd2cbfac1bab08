"""Upkeep reports against SQL over the landed tables and brute force on small rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from landed import data_dir
from oracle import assert_same
from pyspark.sql import functions as F

from crawlscope.operators import pseudonyms
from crawlscope.operators.asof import running_latest
from crawlscope.operators.families import families
from crawlscope.operators.pseudonyms import shareable
from crawlscope.plans import jobs, log_sql, upkeep_reports
from crawlscope.plans.log_reports import api_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refetch_list_and_file_audit(spark, folder):
    for job, sql in ((jobs.refetch_list, log_sql.REFETCH_LIST_SQL), (jobs.landed_file_audit, log_sql.LANDED_FILE_AUDIT_SQL)):
        assert_same(job(spark, data_dir(folder)), data_dir(folder), sql)


def joined(links):
    """Smallest member of the component of every linked node, by merging sets."""
    groups = {}
    for a, b in links:
        both = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(both, both))
    return {n: min(g) for n, g in groups.items() if n != min(g)}


def test_families_of_chains_cycles_and_stars(spark):
    rng = random.Random(4)
    chain = [(f"c{k}", f"c{k + 1}") for k in range(100, 160)]
    star = [(f"s{k}", "hub") for k in range(50)]
    other = [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(120)]
    links = chain + star + other + [("x", "y"), ("y", "z"), ("z", "x"), ("x", "x")]
    odd = [(None, "a"), ("b", None), ("lone", "lone")]
    found = families(spark.createDataFrame(links + odd + links[:3], "l string, r string"), "l", "r").collect()
    assert {r.member: r.head for r in found} == joined([x for x in links if x[0] != x[1]])
    assert families(spark.createDataFrame([], "l string, r string"), "l", "r").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fork_family_traffic(spark, folder):
    logs, watchlist = jobs.crawl_logs(spark, data_dir(folder)), jobs.watchlist(spark, data_dir(folder))
    rows = watchlist.select("id", "url", "forked_from").collect()
    heads = joined([(r.id, r.forked_from) for r in rows if r.forked_from and r.forked_from != r.id])
    members, urls = {}, {}
    for r in rows:
        head = heads.get(r.id, r.id)
        members.setdefault(head, set()).add(r.id)
        urls.setdefault(head, set()).update([r.url] if r.url is not None else [])
    hits, failed = Counter(), Counter()
    for text, n in Counter(r[0] for r in api_rows(logs).select("operation_part").collect()).items():
        for head, named in urls.items():
            if any(url in text for url in named):
                hits[head] += n
                failed[head] += n * ("Failed" in text)
    expected = Counter((min(ids), len(ids), hits[head], failed[head]) for head, ids in members.items())
    assert Counter(map(tuple, upkeep_reports.fork_family_traffic(logs, watchlist).collect())) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monitor_lag(spark, folder):
    points = jobs.metric_points(spark, data_dir(folder)).select("channel", "received_at", "stream_count").collect()
    intake = spark.read.parquet(f"{data_dir(folder)}/monitor_intake.parquet").select("channel", "position", "received_at").collect()
    expected = Counter()
    for p in points:
        known = [e.received_at for e in intake if p.stream_count is not None and e.channel == p.channel and e.position <= p.stream_count]
        lag = (p.received_at - max(known)) if known else None
        expected[(*p, max(known, default=None), None if lag is None else (lag.days * 86400 + lag.seconds) * 10**6 + lag.microseconds)] += 1
    assert Counter(map(tuple, jobs.monitor_lag(spark, data_dir(folder)).collect())) == expected


def test_latest_value_across_buckets(spark):
    rng = random.Random(2)
    history = [(rng.choice("ab"), rng.randrange(300), rng.randrange(1000)) for _ in range(120)]
    points = [(rng.choice("abc"), rng.choice([None, *range(0, 400, 7)]), k) for k in range(150)]
    found = running_latest(
        spark.createDataFrame(points, "g string, at int, k int"), spark.createDataFrame(history, "g string, at int, v int"), "g", "at", "v", bucket=10
    )
    expected = {k: max((v for h, place, v in history if h == g and at is not None and place <= at), default=None) for g, at, k in points}
    assert {r.k: r.v for r in found.collect()} == expected


def second_of(timestamp):
    try:
        return dt.datetime.strptime(timestamp[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def url_of(message):
    return message.split("URL: ", 1)[1].split(", ", 1)[0]


@pytest.mark.parametrize("hours", [24, 100])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_cache_savings(spark, folder, hours):
    by_url = defaultdict(list)
    for r in jobs.crawl_logs(spark, data_dir(folder)).filter("retrieval_stage = 'api_client'").collect():
        if "URL: " in r.operation_part and "Failed" not in r.operation_part and second_of(r.timestamp):
            by_url[url_of(r.operation_part)].append((second_of(r.timestamp), r.downloader_id))
    expected = defaultdict(lambda: [0, 0, 0])
    for requests in by_url.values():
        for at, who in requests:
            earlier = {w for t, w in requests if dt.timedelta(0) < at - t <= dt.timedelta(hours=hours)}
            expected[who][0] += 1
            expected[who][1] += who in earlier
            expected[who][2] += bool(earlier) and who not in earlier
    found = jobs.shared_cache_savings(spark, data_dir(folder), hours).collect()
    assert {r.downloader_id: list(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert sum(r.own_repeats for r in found) and sum(r.shared_repeats for r in found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_templates(spark, folder):
    logs = [(r.retrieval_stage, re.findall(r"[^ \t\r\n]+", r.operation_part), second_of(r.timestamp)) for r in jobs.crawl_logs(spark, data_dir(folder)).collect()]
    size, held = Counter(s for s, _, _ in logs), Counter((s, w) for s, words, _ in logs for w in set(words))
    kinds = defaultdict(list)
    for stage, words, at in logs:
        out = []
        masked = [w if 100 * held[stage, w] >= size[stage] else None for w in words]
        for i, w in enumerate(masked):
            if w is not None or i == 0 or masked[i - 1] is not None:
                out.append("*" if w is None else w)
        kinds[stage, " ".join(out)].append(at)
    expected = Counter()
    for key, times in kinds.items():
        known = [t for t in times if t]
        expected[(*key, len(times), min(known, default=None), max(known, default=None))] = 1
    assert Counter(map(tuple, jobs.message_templates(spark, data_dir(folder)).collect())) == expected


def test_templates_of_a_busy_stage_fill_several_tasks(spark):
    logs = spark.createDataFrame([("busy", f"w{k % 50} done", "2019-02-01T00:00:00") for k in range(200)], "retrieval_stage string, operation_part string, timestamp string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = upkeep_reports.message_templates(logs).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert Counter((r.template, r.messages) for r in found) == Counter((f"w{k} done", 4) for k in range(50))
    assert len({r.task for r in found}) > 1


def test_templates_of_many_stages(spark):
    rows = [(f"s{k}", "a b") for k in range(150)] + [("busy", f"done {k}") for k in range(300)] + [(None, "a b")]
    logs = spark.createDataFrame(rows, "retrieval_stage string, operation_part string").withColumn("timestamp", F.lit("none"))
    found = {(r.retrieval_stage, r.template): r.messages for r in upkeep_reports.message_templates(logs).collect()}
    assert found == {**{(f"s{k}", "a b"): 1 for k in range(150)}, ("busy", "done *"): 300, (None, "*"): 1}


def cleaned(messages, salt=""):
    """Brute-force version of the shareable messages."""
    named = r"(?:(?<=Access: )|(?<=for key ))[A-Za-z0-9]+"
    alias = lambda key: hashlib.sha256((salt + key).encode()).hexdigest()[:40]
    keys = {k for m in messages for k in re.findall(named, m) if len(k) == 40}
    out = []
    for m in messages:
        places = {x.start() for x in re.finditer(named, m)}
        spans = [(x.span(), alias(x[0])) for x in re.finditer("[A-Za-z0-9]+", m) if x.start() in places or x[0] in keys]
        spans += [(x.span(), "0.0.0.0") for x in re.finditer(r"(?<=IP: )[0-9.]+", m)]
        for (a, b), new in sorted(spans, reverse=True):
            m = m[:a] + new + m[b:]
        out.append(m)
    return out


def test_shareable_messages(spark):
    # Made-up keys and addresses.
    key, other, commit = "a1" * 20, "B2" * 20, "c3" * 20
    messages = [
        f"Access: {key}, IP: 10.1.2.3, Remaining: 5", f"again {key} and {commit}", f"for key {other}: wait", f"({other}) {other}x x{key}",
        f"NoAccess: short1, for key two2  {commit}", f"Access: {key} twice {key} and {other}", "IP: 1.2.3.4. IP: x", "  Access: ", "", "for key Access: k1 Access: for key k2, for key for key k3", f"for key  {commit}", f"é{key}é",
    ]
    logs = spark.createDataFrame([(k, m) for k, m in enumerate([*messages, None])], "k int, operation_part string")
    for salt in ("", "pepper"):
        found = {r.k: r.operation_part for r in shareable(logs, salt=salt).collect()}
        assert found == dict(enumerate([*cleaned(messages, salt), None]))


@pytest.mark.parametrize("limit", [0, 1000])
def test_keys_that_stand_elsewhere_few_or_many(spark, monkeypatch, limit):
    """Made-up keys, in repeated, empty and missing messages, looked up in the scan or joined."""
    monkeypatch.setattr(pseudonyms, "KEYS_IN_SCAN", limit)
    keys, commit = [f"{n:040d}" for n in range(3)], "c3" * 20
    messages = [f"Access: {keys[0]}", f"for key {keys[1]} {keys[1]}", f"{keys[0]} {keys[1]} {commit}", f"{keys[0]} {keys[1]} {commit}", keys[2], commit, ""]
    logs = spark.createDataFrame([(m,) for m in [*messages, None, None]], "operation_part string")
    found = Counter(r.operation_part for r in shareable(logs).collect())
    assert found == Counter([*cleaned(messages), None, None])


def test_shareable_messages_are_rewritten_in_one_scan(spark, tmp_path):
    # A made-up key.
    spark.createDataFrame([(f"Access: {'a1' * 20}",), (f"again {'a1' * 20}",)], "operation_part string").write.parquet(str(tmp_path / "log"))
    plan = shareable(spark.read.parquet(str(tmp_path / "log")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [operation_part") == 1 and "Join" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shareable_log(spark, folder):
    rows = jobs.crawl_logs(spark, data_dir(folder)).collect()
    expected = Counter((*r[:4], m) for r, m in zip(rows, cleaned([r.operation_part for r in rows])))
    assert Counter(map(tuple, jobs.shareable_log(spark, data_dir(folder)).collect())) == expected


def test_shareable_log_parses_the_landed_lines_once(spark, monkeypatch, tmp_path):
    # A made-up key.
    lines = [("DEBUG, 2019-02-01T00:00:02+00:00, d-1 -- ghtorrent.rb: Access: k1", "f", 1)]
    spark.createDataFrame(lines, "value string, file_name string, line_no long").write.parquet(str(tmp_path / "crawl_log.parquet"))
    read = []
    monkeypatch.setattr(jobs, "shareable", lambda logs, **options: read.append(logs) or shareable(logs, **options))
    assert [r.operation_part for r in jobs.shareable_log(spark, str(tmp_path)).collect()] == cleaned(["Access: k1"])
    assert read[0].inputFiles() and not any("crawl_log.parquet" in name for name in read[0].inputFiles())
