"""Link accounts that share a phone number or home IP address.

These jobs read the raw log because the event table stores only masked phone numbers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessontrail.operators.graph import (
    clique_edges,
    connected_components,
    nearest_sources,
)
from lessontrail.operators.parsing import parse_valid_events
from lessontrail.operators.ranking import top_n_per_group
from lessontrail.sources.scratch import materialize

# A phone number or IP with more accounts is a placeholder or a school gateway, not a household.
MAX_SHARING_ACCOUNTS = 10


def group_linked_accounts(
    log_lines: DataFrame, max_sharing: int = MAX_SHARING_ACCOUNTS
) -> DataFrame:
    """Group directly or transitively linked accounts into connected components.

    Small groups are households, and large ones suggest an account farm. ``group_uid`` is the
    group's smallest ``uid``; an account without links has a ``group_size`` of one.
    """
    contacts = materialize(_extract_contacts(log_lines))
    edges = clique_edges(_group_accounts_by_contact(contacts, max_sharing))
    labels = materialize(
        contacts.selectExpr("uid AS node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .selectExpr("node AS uid", "nvl(component, node) AS component")
    )
    groups = materialize(
        labels.groupBy("component").agg(
            F.min("uid").alias("group_uid"), F.count("*").alias("group_size")
        )
    )
    return labels.join(groups, "component").drop("component")


def hops_from_flagged_users(
    log_lines: DataFrame,
    flagged_users: DataFrame,
    max_sharing: int = MAX_SHARING_ACCOUNTS,
) -> DataFrame:
    """Find the accounts connected to a flagged account, as candidates for review.

    ``hops`` is the shortest-path distance to a flagged account, or 0 for that account itself.
    ``nearest_uid`` is the nearest flagged account, with ties broken by the smallest ``uid``.
    """
    contacts = materialize(_extract_contacts(log_lines))
    flagged = contacts.select("uid").distinct().join(flagged_users, "uid", "left_semi")
    distances = nearest_sources(
        _group_accounts_by_contact(contacts, max_sharing), flagged.toDF("node")
    )
    return distances.selectExpr("node AS uid", "hops", "source AS nearest_uid")


def _extract_contacts(log_lines: DataFrame) -> DataFrame:
    """Return each logged-in account's phone numbers and home (Wi-Fi) IPs, empty where missing."""
    return (
        parse_valid_events(log_lines)
        .filter("uid != ''")
        .selectExpr(
            "uid",
            "stack(2, 'phone', phone, 'home', if(net_config = 'WIFI', ip, '')) AS (kind, contact)",
        )
        .distinct()
    )


def _group_accounts_by_contact(contacts: DataFrame, max_sharing: int) -> DataFrame:
    """Collect the accounts that share each phone number or IP into a ``nodes`` array.

    Keeping ``max_sharing + 1`` accounts is enough to exclude a contact that exceeds the limit,
    so the remaining accounts of a hot key are dropped before the shuffle.
    """
    group_keys = ["kind", "contact"]
    return (
        top_n_per_group(
            contacts.filter("contact != ''"), group_keys, ["uid"], max_sharing + 1
        )
        .groupBy(group_keys)
        .agg(F.sort_array(F.collect_list("uid")).alias("nodes"))
        .filter(F.size("nodes").between(2, max_sharing))
        .select("nodes")
    )
