"""Claims on ranges of batch and voucher numbers, for imports that may run at the same time.

Every import claims its numbers before it uses them.  Claims are small files
``<root>/_claims/<n>``, numbered without gaps.  A claim starts where the one
before it ends, and becomes visible in one step that fails if the next place is
taken; whoever loses reads the winner's claim and tries the place after it.  So
two imports never share a number, and the newest claim says where to go on.

A claim belongs to a run.  A run that is repeated after a stop finds its claim
and gets its old numbers.  Numbers of a run that is given up stay unused.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException

CLAIMS = "_claims"
_SCHEMA = "place bigint, run string, first_batch bigint, last_batch bigint, first_voucher bigint, last_voucher bigint"


def publish_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` with its whole content in one step; False if it exists already.

    The content is written under another name first.  On HDFS and stores like
    it a rename refuses a name that is taken.  On a mounted file system it would
    replace the file, so there a hard link is made, which does not.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    target = hadoop.Path(path)
    files = target.getFileSystem(conf)
    draft = hadoop.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    out = files.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if files.getUri().getScheme() == "file":
            os.link(draft.toUri().getPath(), target.toUri().getPath())
            return True
        return not files.exists(target) and files.rename(draft, target)
    except FileExistsError:
        return False
    finally:
        files.delete(draft, False)


def claim_numbers(
    spark: SparkSession, root: str, run: str, batches: int, vouchers: int, last_batch: int, last_voucher: int
) -> tuple[int, int]:
    """Claim that many numbers for ``run``; returns the last batch and voucher number before them.

    Numbers go on from the newest claim, or from ``last_batch`` and
    ``last_voucher`` where those are higher.
    """
    while True:
        try:
            claims = spark.read.schema(_SCHEMA).option("mode", "FAILFAST").json(os.path.join(root, CLAIMS, "[0-9]*"))
            own, newest = claims.where(claims["run"] == run).first(), claims.orderBy(claims["place"].desc()).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            own = newest = None
        if own is not None:
            if (own["last_batch"] - own["first_batch"] + 1, own["last_voucher"] - own["first_voucher"] + 1) != (batches, vouchers):
                raise ValueError(f"run {run} has claimed another amount of numbers before")
            return own["first_batch"] - 1, own["first_voucher"] - 1
        if newest is not None:
            last_batch, last_voucher = max(last_batch, newest["last_batch"]), max(last_voucher, newest["last_voucher"])
        place = newest["place"] + 1 if newest is not None else 1
        claim = {
            "place": place,
            "run": run,
            "first_batch": last_batch + 1,
            "last_batch": last_batch + batches,
            "first_voucher": last_voucher + 1,
            "last_voucher": last_voucher + vouchers,
        }
        if publish_new(spark, os.path.join(root, CLAIMS, f"{place:012d}"), json.dumps(claim) + "\n"):
            return last_batch, last_voucher
