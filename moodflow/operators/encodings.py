"""The encoding of message bodies that are not valid UTF-8.

Most such bodies are either written in Latin-1, where every accented letter is one byte, or
UTF-8 in which a byte was added or lost.  Bytes above 127 tell them apart: UTF-8 text holds
whole sequences of two to four of them, while in Latin-1 they mostly stand alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import decode_lenient, is_well_formed_utf8

#: One well-formed UTF-8 sequence of several bytes, with each byte read as one character.
_TAIL = r"[\x80-\xBF]"
SEQUENCE = "|".join(
    [
        rf"[\xC2-\xDF]{_TAIL}",
        rf"\xE0[\xA0-\xBF]{_TAIL}",
        rf"[\xE1-\xEC\xEE\xEF]{_TAIL}{_TAIL}",
        rf"\xED[\x80-\x9F]{_TAIL}",
        rf"\xF0[\x90-\xBF]{_TAIL}{_TAIL}",
        rf"[\xF1-\xF3]{_TAIL}{_TAIL}{_TAIL}",
        rf"\xF4[\x80-\x8F]{_TAIL}{_TAIL}",
    ]
)
#: Bytes that hardly occur in Latin-1 text: control codes other than the line end 85, and the two
#: highest letters; or a letter of the upper half of the capitals at the very end, cut off after it.
UNUSUAL = r"[\x80-\x84\x86-\x9F\xFE\xFF]|[\xC2\xC3]\z"


def body_encoding(value: Column | str) -> Column:
    """'utf8', 'latin1' or 'damaged' for a message body; NULL for NULL.

    Well-formed bodies are 'utf8'.  Of the others, those are 'latin1' in which more high bytes stand
    alone than form sequences, and none of the bytes left alone is unusual in Latin-1.
    """
    value = F.col(value) if isinstance(value, str) else value
    letters = F.decode(value, "ISO-8859-1")

    def judged(text: Column) -> Column:
        alone = F.regexp_replace(text, SEQUENCE, "")
        sequences = F.regexp_count(text, F.lit(SEQUENCE))
        is_latin = (F.regexp_count(alone, F.lit(r"[\x80-\xFF]")) > sequences) & ~F.regexp_like(alone, F.lit(UNUSUAL))
        return F.when(is_latin, "latin1").otherwise("damaged")

    other = F.transform(F.array(letters), judged)[0]
    return F.when(value.isNull(), None).when(is_well_formed_utf8(value), "utf8").otherwise(other)


def recover_message_text(log: DataFrame) -> DataFrame:
    """``(seq, encoding, text)``: each message once, read in the encoding it was probably written in.

    Damaged bodies lose their invalid bytes, as in lenient decoding."""
    once = log.select("seq", "value").dropDuplicates(["seq"])
    read = once.select("seq", "value", body_encoding("value").alias("encoding"))
    text = F.when(F.col("encoding") == "latin1", F.decode("value", "ISO-8859-1")).otherwise(decode_lenient("value"))
    return read.select("seq", "encoding", text.alias("text"))


def recovery_accuracy(log: DataFrame) -> DataFrame:
    """How often altered bodies are recognised: ``(alteration, encoding, n_bodies, share)``.

    Well-formed bodies are rewritten in Latin-1 where that is possible and makes them invalid, or get
    one stray byte: FF, FE or 80 at a place that a hash chooses, or C3 at the end.
    """
    sound = log.select("seq", "value").dropDuplicates(["seq"]).where(is_well_formed_utf8("value") & (F.octet_length("value") > 0))
    text = F.col("value").cast("string")
    latin = sound.where(F.regexp_like(text, F.lit(r"[\x{A0}-\x{FF}]")) & ~F.regexp_like(text, F.lit(r"[^\x{00}-\x{FF}]")))
    latin = latin.select(F.lit("latin1").alias("alteration"), F.lit("latin1").alias("expected"), F.encode(text, "ISO-8859-1").alias("body"))
    latin = latin.where(~is_well_formed_utf8("body"))
    size = F.octet_length("value")
    altered = [latin]
    for name in ("FF", "FE", "80", "C3"):
        at = size if name == "C3" else F.pmod(F.xxhash64("seq", F.lit(name)), size + 1).cast("int")
        body = F.concat(F.substring("value", F.lit(1), at), F.lit(bytes.fromhex(name)), F.substring("value", at + 1, size))
        altered.append(sound.select(F.lit(f"stray {name}").alias("alteration"), F.lit("damaged").alias("expected"), body.alias("body")))
    rows = altered[0]
    for more in altered[1:]:
        rows = rows.unionByName(more)
    right = F.avg((body_encoding("body") == F.col("expected")).cast("double"))
    return rows.groupBy("alteration", F.col("expected").alias("encoding")).agg(F.count("*").alias("n_bodies"), right.alias("share"))
