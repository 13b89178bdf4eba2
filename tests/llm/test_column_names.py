"""Columns of the input keep their names and values, whatever names the operators use for their own."""

from __future__ import annotations

import pytest

from radarline.llm import decontamination, language_id, line_dedup, near_duplicates, personal_data, quality_rules, toxicity

NAMES = ["_id", "_hash", "_removed", "_gone", "_found", "_lang", "_label", "__ID", "id", "label", "n", "band"]


@pytest.fixture(scope="module")
def named(spark):
    texts = ["some plain words stand here", "other words are in this text", None, ""]
    return spark.createDataFrame([(i, t, *NAMES) for i, t in enumerate(texts)], ["doc_id", "text", *NAMES])


def test_all_columns_survive(spark, named):
    benchmark = spark.createDataFrame([("b", "a passage that no text has")], "item_id string, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    machine = toxicity.fit(named, labels)
    model = language_id.fit(named.withColumnRenamed("_lang", "lang"))
    for done in [
        line_dedup.without_repeated_lines(named),
        near_duplicates.without_near_duplicates(named),
        decontamination.without_contaminated(named, benchmark),
        toxicity.score_toxicity(named, machine),
        language_id.identify_languages(named, model),
        personal_data.find_personal_data(named, personal_data.SpanField().fit([("key = aB3dE5fG7hJ9kL1mN3pQ5 end", 6, 27)])),
        quality_rules.text_statistics(named),
    ]:
        rows = done.select(*NAMES).collect()
        assert len(rows) == 4 and all(list(r) == NAMES for r in rows)
