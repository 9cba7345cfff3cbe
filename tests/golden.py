"""A small hand-worked history: one roster and one log of five commits.

The people, mails and companies are made up for the tests.
"""

import datetime as dt

ROSTER = [
    "Acme,Ada Stone,ada@acme.test",
    '"Globex, Inc.",Bo Chen,bo@globex.test,10,2,3,1',
    "Initech,Ada Stone,ada@initech.test",
    "Initech,Cy Park,",
]

LOG = """commit 1111111111111111111111111111111111111111 (HEAD -> main)
Author: Ada Stone <ada@acme.test>
Date:   Thu Dec 31 20:00:00 2020 -0800

    Speed up the cache

    Author: Cy Park
    Reviewed-by: Bo Chen

 a.c | 10 +++++++---
 b.c |  4 +++-
 2 files changed, 10 insertions(+), 4 deletions(-)

commit 2222222222222222222222222222222222222222
Merge: 4444444 3333333
Author: Bo Chen <bo@globex.test>
Date:   Mon Jun 1 12:00:00 2020 +0000

    Merge the docs branch

    commit 3333333 adds the guide

commit 3333333333333333333333333333333333333333
Author: Ada Stone <ada@home.test>
Date:   Mon Mar 2 09:00:00 2020 +0100

    Add a guide (the draft had 9 files changed, 9 deletions(-))

    Author: Di Ross

 guide.md | 5 +++++
 1 file changed, 5 insertions(+)

commit 4444444444444444444444444444444444444444
Author: A. Stone <ada@acme.test>
Date:   Wed Jan 1 01:30:00 2020 +0530

    Drop a dead line

 a.c | 1 -
 1 file changed, 1 deletion(-)

commit 5555555555555555555555555555555555555555
Author: Ada Stone <ada@acme.test>
Date:   Fri Nov 1 10:00:00 2019 +0000

    First import

 a.c | 50 +++++
 b.c | 30 +++
 c.c | 20 ++
 3 files changed, 100 insertions(+)
"""

DELIVERED = dt.datetime(2021, 2, 1, 12, 0, 0)


def log_rows(text=LOG, log_id=1, repo_path="/repos/alpha", delivered=DELIVERED, shuffle=True):
    rows = [(log_id, repo_path, delivered, i + 1, line)
            for i, line in enumerate(text.split("\n"))]
    return list(reversed(rows)) if shuffle else rows


def frames(spark, logs=None, roster=None):
    from commitlake import schemas
    log_lines = spark.createDataFrame(logs if logs is not None else log_rows(), schemas.LOG_LINES)
    roster_rows = roster if roster is not None else ROSTER
    roster_lines = spark.createDataFrame([(i + 1, line) for i, line in enumerate(roster_rows)],
                                         schemas.ROSTER_LINES)
    return log_lines, roster_lines
