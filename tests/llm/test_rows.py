from tallyhouse.llm.rows import document_key
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import DOCS_SCHEMA, NO_BROADCAST_SETTINGS, make_df
from tests.plan_shapes import explained, settings


def test_join_on_document_key_after_dedup_needs_no_extra_shuffle(spark):
    docs = make_df(
        spark, [(None, "a"), (1, None), (2, "b"), (2, "b"), (2, "c")], DOCS_SCHEMA
    )
    keyed_df = docs.withColumn("doc", document_key("doc_id", "text"))
    materialized_keys = materialize(keyed_df.select("doc"), "keys")
    with settings(spark, NO_BROADCAST_SETTINGS):
        joined_df = keyed_df.dropDuplicates(["doc"]).join(
            materialized_keys, "doc", "left_semi"
        )
        assert explained(joined_df).count("Exchange") == 2
        assert joined_df.count() == 4
