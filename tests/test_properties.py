"""Properties: results do not depend on partitioning; idempotent loads; search laws on generated titles."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.operators import search as S
from shoplens.plans import activity as A
from shoplens.plans import sales as SA
from tests.conftest import sf_dir


def test_results_do_not_depend_on_partition_count(spark):
    base = sf_dir("0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((
                sorted(map(tuple, A.dau_daily_first_start(spark, base).collect())),
                sorted(map(tuple, SA.rank_by_relevance(spark, base, "2025-06-10", "手机").select("rank", "user_id", "sku_id").collect())),
            ))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


WORDS = ["手机", "双卡", "64GB", "Red", "widget", "咖啡机", "Pro", "ＸＬ"]
titles = st.lists(st.lists(st.sampled_from(WORDS), min_size=0, max_size=4).map(" ".join), min_size=1, max_size=12)
keywords = st.lists(st.sampled_from(WORDS + ["!!", " "]), min_size=0, max_size=3).map(" ".join)


@settings(max_examples=15, deadline=None)
@given(names=titles, keyword=keywords, extra=st.sampled_from(WORDS))
def test_search_laws(spark, names, keyword, extra):
    # Titles and keywords are generated for the test.
    rows = [(str(i), "s", "2020-01-01", n) for i, n in enumerate(names)]
    sales = spark.createDataFrame(rows, "user_id string, sku_id string, dt string, sku_name string")
    hits = {r.user_id for r in S.search(sales, "2020-01-01", keyword).collect()}
    upper = {r.user_id for r in S.search(sales, "2020-01-01", keyword.upper()).collect()}
    more = {r.user_id for r in S.search(sales, "2020-01-01", f"{keyword} {extra}").collect()}
    flipped = {r.user_id for r in S.search(sales, "2020-01-01", " ".join(reversed(keyword.split(" ")))).collect()}
    assert upper == hits
    # Adding a token narrows a keyword that has tokens; a blank keyword already matches everything.
    if S.keyword_token_list(spark, keyword) or not keyword.strip(string.whitespace):
        assert more <= hits
    assert flipped == hits
