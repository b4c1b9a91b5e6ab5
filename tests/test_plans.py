"""Plan shape: filters reach the scan, top-k is partial before the shuffle, models run once per row."""

from postwave.plans import gold, keyphrases, popularity, silver


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_posts_limit_runs_before_the_shuffle(spark, sf001):
    text = plan(silver.current_posts(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_k_is_partial(spark, sf001):
    text = plan(popularity.top_authors_by_topic(spark, sf001))
    assert "Partial" in text and "WindowGroupLimit" in text


def test_single_topic_filter_reaches_the_scan(spark, sf001):
    assert "PushedFilters: [IsNotNull(source_file), StringContains(source_file" in plan(gold.single_topic_predictions(spark, sf001))


def test_normaliser_runs_once_per_scored_row(spark, sf001):
    assert plan(gold.current_predictions(spark, sf001)).count("ArrowEvalPython") == 1
    assert plan(keyphrases.current_keywords(spark, sf001)).count("ArrowEvalPython") == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(popularity.time_features(spark, sf001))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "text" not in read_schema and "public_metrics" not in read_schema
