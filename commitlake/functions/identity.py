"""Splitting an ``Author:`` mention into a name and a mail.

The rules follow the loader's behaviour exactly: the name is everything
before the first `` <``; the mail is the text after it up to the next
`` <`` or the end, less one trailing ``>``.  Nothing is trimmed or
case-folded.  ``A <a>, B <b>`` therefore gives name ``A`` and mail
``a>, B``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_identity(text: Column, keep_empty_email: bool = False) -> Column:
    """A struct ``(name, email, ok)`` for one mention text.

    ``ok`` is false when the text has ``<`` but no `` <``, or the name is
    empty; name and email are then NULL.  An empty mail (``<>``) is NULL
    unless ``keep_empty_email`` is set, which keeps it as ``''``.
    """
    has_bracket = F.instr(text, "<") > 0
    has_split = F.instr(text, " <") > 0
    name = F.when(has_bracket, F.substring_index(text, " <", 1)).otherwise(text)
    after = F.substring(text, F.instr(text, " <") + 2, 1 << 30)
    mail = F.regexp_replace(F.substring_index(after, " <", 1), ">\\z", "")
    if not keep_empty_email:
        mail = F.when(mail != "", mail)
    email = F.when(has_bracket, mail)
    ok = ~(has_bracket & ~has_split) & (name != "")
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        F.when(ok, name).alias("name"),
        F.when(ok, email).alias("email"),
        ok.alias("ok"),
    )
