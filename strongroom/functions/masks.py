"""Column masks for customer PII.

Each mask leaves the value unchanged for a privileged caller and otherwise
keeps only a short suffix. ``privileged`` is a Python bool resolved once per
caller, so Catalyst folds the branch away and the mask costs one expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups whose members see PII in clear.
PRIVILEGED_GROUPS = ["compliance_officers", "data_engineers", "admins"]
# Group whose members see only customers with flagged transactions.
INVESTIGATOR_GROUP = "fraud_investigators"


def _last4(col: Column) -> Column:
    # the last four code points, or the whole string when shorter
    return F.right(col, F.lit(4))


def mask_ssn(col: Column, privileged: bool = False) -> Column:
    """``XXX-XX-`` and the last four characters; NULL stays NULL."""
    return col if privileged else F.concat(F.lit("XXX-XX-"), _last4(col))


def mask_phone(col: Column, privileged: bool = False) -> Column:
    """``XXX-XXX-`` and the last four characters; NULL stays NULL."""
    return col if privileged else F.concat(F.lit("XXX-XXX-"), _last4(col))


def mask_email(col: Column, privileged: bool = False) -> Column:
    """``***@`` and the text between the first ``@`` and the next one or the end.

    An address without ``@`` gives NULL.
    """
    if privileged:
        return col
    domain = F.get(F.split(col, "@"), 1)
    return F.concat(F.lit("***@"), domain)
