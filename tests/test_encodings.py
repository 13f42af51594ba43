"""Recovery of message bodies in another encoding, on made-up bodies and on altered ones of the log."""

from __future__ import annotations

from moodflow.operators.encodings import recover_message_text, recovery_accuracy
from moodflow.sources.tables import read_table


def test_each_kind_of_body_is_read_in_its_encoding(spark):
    bodies = [
        ("größe".encode(), "utf8", "größe"),
        (b"", "utf8", ""),
        (None, None, None),
        ("größe très cher".encode("latin-1"), "latin1", "größe très cher"),
        ("große\xa0Maße, süß".encode("latin-1"), "latin1", "große\xa0Maße, süß"),
        (b"soft \xffbear", "damaged", "soft bear"),
        ("süße Bären".encode()[:-4], "damaged", "süße B"),
        ("é".encode() + b"\xe9", "damaged", "é"),
        (b"plush \xc3", "damaged", "plush "),
    ]
    rows = [(i, bytearray(b) if b is not None else None) for i, (b, _, _) in enumerate(bodies)]
    found = recover_message_text(spark.createDataFrame(rows + rows[:4], "seq long, value binary")).collect()
    assert {tuple(r) for r in found} == {(i, e, t) for i, (_, e, t) in enumerate(bodies)} and len(found) == len(bodies)


def test_altered_bodies_of_the_log_are_recognised(spark, sf001):
    found = {r.alteration: r for r in recovery_accuracy(read_table(spark, sf001, "message_log")).collect()}
    assert set(found) == {"latin1", "stray FF", "stray FE", "stray 80", "stray C3"}
    assert all(r.n_bodies > 100 and r.share >= 0.95 for r in found.values()), found
