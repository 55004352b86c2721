"""Hand-built record files: sectioning, truncation, dialects, payment groups, field rules, text reading."""

from __future__ import annotations

from pyspark.sql import functions as F
from twinledger.operators import  records
from twinledger.sources.lines import read_record_lines, read_text_lines

LINES = "side string, file_path string, line_no bigint, line string"
HOT_B = "/srv/bspout/baseline/r7/QX/20260316/QXHOT1"
HOT_C = "/srv/bspout/online/Europe/QX/20260316/QXHOT1"


def rec(rtype: str, body: dict[int, str] | None = None, width: int = 136) -> str:
    """A fixed-width record: type at 1-3 and 12-13, other fields at their 1-based positions."""
    chars = [" "] * width
    chars[0:3] = rtype[:3]
    chars[11:13] = rtype[3:5] if len(rtype) == 5 else "  "
    for pos, text in (body or {}).items():
        chars[pos - 1:pos - 1 + len(text)] = text
    return "".join(chars)


def lines_df(spark, side, path, recs, start=1, step=1):
    return spark.createDataFrame(
        [(side, path, start + i * step, r) for i, r in enumerate(recs)], LINES
    )


def layout(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/record_layout.parquet")


def hot_file():
    return [
        rec("BFH01"),
        rec("BCH02"),
        rec("BOH03", {14: "AGENT001"}),
        rec("BKT06", {25: "125"}),
        rec("BKS24", {29: "DOC0000001", 72: "TKTT"}),
        rec("BKS24", {29: "DOC0000002", 72: "TKTT"}),
        rec("BKT06", {25: "220"}),
        rec("BKS24", {29: "DOC0000003", 72: "TKTT"}),
        rec("BKT06", {25: "330"}),
        rec("BKS24", {29: "DOC0000003", 72: "CANX"}),
        rec("BOT93", {88: "TKTT"}),
        rec("BOT93", {88: "CANX"}),
        rec("BOT94"),
        rec("BCT95"),
        rec("BCT95"),
        rec("BFT99"),
        "AZZZ trailing junk",
        rec("BKT06"),
    ]


def test_truncation_only_touches_hot_files(spark):
    df = spark.createDataFrame(
        [
            ("baseline", "/x/QXHOT", 1, "BFH"),
            ("baseline", "/x/QXHOT", 2, "A junk"),
            ("baseline", "/x/QXHOT", 3, "BFT"),
            ("baseline", "/x/CSI1", 1, "A kept"),
        ],
        LINES,
    )
    assert [r["line_no"] for r in records.truncate_at_sentinel(df).collect()] == [1]


def test_record_lines_drop_blanks_and_renumber(spark):
    df = spark.createDataFrame(
        [("candidate", "/a/F1", 5, "L1"), ("candidate", "/a/F1", 9, " \t\r"), ("candidate", "/a/F1", 20, " L2 "),
         ("candidate", "/a/F1", 1000, "")],
        LINES,
    )
    got = [(r["line_no"], r["line"], r["file_name"]) for r in read_record_lines(df, chunk=4).orderBy("line_no").collect()]
    assert got == [(1, "L1", "F1"), (2, " L2 ", "F1")]


def test_text_files_keep_line_order_across_splits(spark, tmp_path):
    folder = tmp_path / "QX" / "20260316"
    folder.mkdir(parents=True)
    text = [f"{i:06d} record" for i in range(5000)]
    (folder / "QXHOT9").write_text("\n".join(text) + "\n")
    (folder / "QXHOT8").write_text("one\ntwo\n")
    prev = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, str(tmp_path), "candidate")
        got = df.where(F.col("file_path").endswith("QXHOT9")).orderBy("line_no").select("line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", prev)
    assert [r["line"] for r in got] == text


def dish_file(docs, zero_safm=()):
    recs = [rec("CFH", {17: "260316"}, 168), rec("CIH", {12: "AIR01"}, 168), rec("CBH", {55: "AGENT001"}, 168)]
    for d in docs:
        safm = "0" * 11 if d in zero_safm else "00000000123"
        recs.append(rec("CBR", {12: f"{d:014d}", 26: "00000001000", 158: safm}, 168))
        recs.append(rec("COR", {12: f"TEXT {d}"}, 168))
    recs += [rec("CBT", width=168), rec("CIT", width=168), rec("CFT", width=168)]
    return recs


def test_csi_file_name_rules(spark):
    formats = spark.createDataFrame(
        [
            ("baseline", "/b/AXQX000003.cap", "cap"), ("baseline", "/b/cKT00000301", "dish"),
            ("baseline", "/b/MC00001", "dish"), ("baseline", "/b/TPWB00000505", "dish"), ("baseline", "/b/TPWB00000501", "dish"),
            ("candidate", "/c/000ZUNPY0047", "dish"), ("candidate", "/c/ABCD", None),
        ],
        "side string, file_path string, format string",
    )
    got = {r["file_name"]: (r["acceptor"], r["airline"]) for r in records.derive_csi_file_attrs(formats).collect()}
    assert got == {
        "AXQX000003.cap": ("AMEX", None), "cKT00000301": (None, "301"), "MC00001": ("MC", None),
        "TPWB00000505": ("TP", None), "TPWB00000501": ("0000", None), "000ZUNPY0047": ("00", None), "ABCD": (None, None),
    }
