"""Rows tagged with one topic, and the filter that selects them again."""

from postwave.operators.posts import filter_topic, tag_topic, union_topics


def test_tagged_topics_are_selected_by_topic_and_language(spark):
    posts = spark.createDataFrame([(1, "en"), (2, "EN"), (3, None), (4, "de")], "id long, lang string")
    both = union_topics([tag_topic(posts, "a"), tag_topic(posts.drop("lang"), "b"), tag_topic(posts, "a b")])
    assert both.count() == 12
    assert [r.id for r in filter_topic(both, "a").collect()] == [1]
    assert [r.id for r in filter_topic(both, "a b", "de").collect()] == [4]
    assert filter_topic(both, "b").count() == 0
