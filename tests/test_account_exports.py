"""Export files as a stream: each file once, malformed lines apart."""

import os
import tempfile

from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.streaming.account_exports import take_in_exports

HEADER = ",".join(name.replace("_", " ").capitalize() for name, _ in S.EXPORT_COLUMNS)
# Lines made up for the test.
SOUND = 'KS,128,415,No," yes",25,265.1,110,45.07,197.4,99,16.78,244.7,91,11.01,10.0,3,2.7,1,False'
GAPS = ",128,,No,Yes,25,NaN,110,45.07,197.4,99,16.78,244.7,91,11.01,10.0,3,2.7,1,"
BAD_NUMBER = SOUND.replace("128", "128.0")
SHORT = "KS,128,415"


def test_files_are_taken_in_once(spark):
    files, accounts, quarantine, checkpoint = (tempfile.mkdtemp(prefix=kind) for kind in ("files-", "accounts-", "malformed-", "checkpoint-"))
    name = F.regexp_extract("_metadata.file_path", "([^/]*)$", 1)

    def add(file, *lines):
        with open(os.path.join(files, file), "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in lines))

    def taken():
        rows = take_in_exports(spark, files, name, accounts, quarantine, checkpoint, max_files_per_trigger=1).collect()
        return sorted((r.file_name, r.malformed_line, r.state, r.account_length, r.voice_mail_plan) for r in rows if r.malformed_line), \
            sorted((r.file_name, str(r.state), r.account_length, r.area_code, r.voice_mail_plan, str(r.total_day_minutes), r.churn) for r in rows if not r.malformed_line)

    add("a.csv", "﻿" + HEADER, SOUND, SOUND + "\r", "", HEADER, GAPS, BAD_NUMBER + "\r")
    first = ([("a.csv", BAD_NUMBER, None, None, None)],
             [("a.csv", "KS", 128, 415, " yes", "265.1", "False")] * 2 + [("a.csv", "None", 128, None, "Yes", "nan", None)])
    assert taken() == taken() == first
    add("b.csv", HEADER, SHORT, SOUND)
    assert taken() == (first[0] + [("b.csv", SHORT, None, None, None)], first[1] + [("b.csv", "KS", 128, 415, " yes", "265.1", "False")])
