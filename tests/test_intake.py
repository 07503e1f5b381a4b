"""Deliveries taken into the published review table against cleaning all lines at once."""

from trustlens.plans import intake
from trustlens.plans.cleaning import clean_review_rows
from trustlens.session import new_output_dir
from trustlens.sources.tables import load_table
from trustlens.sources.versions import pieces, read_published


def rows(df):
    return sorted(map(repr, df.collect()))


def test_published_reviews_equal_cleaning_everything(spark, data_root):
    d, folder = f"{data_root}/sf0.001", new_output_dir(spark, "published")
    old, new = load_table(spark, d, "reviews"), load_table(spark, d, "new_reviews")
    parts = [old, new]
    for lines in parts:
        statuses = intake.take_delivery(spark, lines, folder)
    everything = old.unionByName(new)
    assert rows(read_published(spark, folder, "reviews")) == rows(clean_review_rows(everything))

    first, seen = {}, {r["review_seq"] for r in old.collect()}
    for r in sorted(everything.collect(), key=lambda r: r["review_seq"]):
        first.setdefault((r["user_id"], r["text"] or ""), r["review_seq"])
    want = []
    for r in new.collect():
        at = first[r["user_id"], r["text"] or ""]
        want.append((r["review_seq"], "known" if at in seen else "accepted" if at == r["review_seq"] else "repeat", at))
    assert sorted(map(tuple, statuses.collect())) == sorted(want)

    before = rows(read_published(spark, folder, "reviews"))
    again = intake.take_delivery(spark, new, folder)
    assert {r["status"] for r in again.collect()} == {"known"}
    assert rows(read_published(spark, folder, "reviews")) == before


def test_readers_keep_their_version_and_keys_are_merged(spark):
    folder = new_output_dir(spark, "published")
    schema = "review_seq long, user_id string, parent_asin string, text string, images array<string>, rating double, timestamp long, verified_purchase boolean, helpful_vote long"

    def delivery(start):
        return spark.createDataFrame([(start + k, "u", "p", f"text {(start + k) // 2}", None, 5.0, 0, True, 0) for k in range(10)]
                                     + [(start + 10, None, None, None, None, None, None, None, None)], schema)

    for n in range(5):
        if n == 2:
            reader = read_published(spark, folder, "reviews")
        intake.take_delivery(spark, delivery(n * 11), folder, buckets=4, most_pieces=3)
    assert reader.count() == 12
    assert read_published(spark, folder, "reviews").where("user_id = 'u'").count() == len({(n * 11 + k) // 2 for n in range(5) for k in range(10)})
    assert len(pieces(spark, folder)["keys"]) == 2 == len(pieces(spark, folder)["filters"])
