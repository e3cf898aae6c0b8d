"""Claim CSV files made up for the test, damaged ones among them."""

import os

from claimlens.sources.claim_files import read_claim_files

FILES = {
    "a.csv": 'claim_id,claim_text,claim_amount,upload_id,row_number\nC1,"Said ""no"",\r\nthen\nleft", $1200,1,1\nC2,x,5,1,2,surplus\nC3,"two\nlines",1\n ,text,1,1,4\nC5,,1,1,5\nC6,ü ,N/A,1,6\n',
    "b.csv": "﻿notes,claim_id,claim_text,row_number,upload_id,other\n,C7,plain,1,2,o\nnote\\,C8, kept ,2,2,o\nn,C9,text,?,2,o\n",
    "c.csv": "claim_id,claim_amount,upload_id,row_number\nC9,1,3,1\n",
    "d.csv": "claim_id,claim_text,claim_text,upload_id,row_number\nC9,a,b,4,1\n",
    "e.csv": "",
}


def test_files_of_all_kinds(spark, scratch_dir):
    for name, content in FILES.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="") as file:
            file.write(content)
    found = read_claim_files(spark, scratch_dir)
    assert sorted(map(tuple, found.accepted.collect())) == [
        (1, 1, "C1", 'Said "no",\r\nthen\nleft', 1200.0, None, None),
        (1, 6, "C6", "ü ", None, None, None),
        (2, 1, "C7", "plain", 0.0, None, None),
        (2, 2, "C8", " kept ", 0.0, None, "note\\"),
    ]
    assert sorted((os.path.basename(r["file"]), r["problem"]) for r in found.rejected.collect()) == [("c.csv", "missing claim_text"), ("d.csv", "repeated claim_text")]
    bad = found.quarantined.collect()
    assert sorted(r["problem"] for r in bad) == ["blank claim_id", "blank claim_text", "no upload_id or row_number", "wrong number of cells", "wrong number of cells"]
    assert {r["record"].strip() for r in bad if r["record"]} == {"C2,x,5,1,2,surplus", 'C3,"two\nlines",1'}
