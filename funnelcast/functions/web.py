"""Expressions over nested web-analytics events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channels the paid-media reports keep, matched anywhere in the lower-cased
# "source/medium" text (unanchored: google/organic and metacritic/referral pass).
PAID_CHANNEL_PATTERN = r"(facebook|fb|meta|instagram|tiktok|google|google[_\s-]?ads|gads)"

SESSION_EVENT = "session_start"
PURCHASE_EVENT = "purchase"


def param_keys(params: Column) -> Column:
    """The parameter keys of an event, in order: a field extraction over the array,
    code-generated, computed once per row and then searched per key."""
    return params.getField("key")


def param_entry(params: Column, keys: Column, key: str) -> Column:
    """The first parameter entry with exactly that key, NULL when absent.

    ``array_position`` finds the first match in one scan of the key array;
    ``get`` returns NULL for a missing index instead of failing like ``[]``.
    """
    return F.get(params, F.array_position(keys, F.lit(key)) - 1)


def event_param(params: Column, keys: Column, key: str, slot: str = "string_value") -> Column:
    """One typed slot of the first entry with that key (NULL if absent)."""
    return param_entry(params, keys, key)["value"][slot]


def numeric_param(params: Column, keys: Column, key: str = "value") -> Column:
    """The double slot of the first entry with that key, else its integer slot as double."""
    value = param_entry(params, keys, key)["value"]
    return F.coalesce(value["double_value"], value["int_value"].cast("double"))


def resolve_attribution(traffic_source: Column, params: Column, keys: Column) -> dict[str, Column]:
    """source, medium and campaign: the struct field first, else the parameter."""
    return {
        "source": F.coalesce(traffic_source["source"], event_param(params, keys, "source")),
        "medium": F.coalesce(traffic_source["medium"], event_param(params, keys, "medium")),
        "campaign": F.coalesce(traffic_source["name"], event_param(params, keys, "campaign")),
    }


def channel_key(source: Column, medium: Column) -> Column:
    """'source/medium' with case kept; NULL if either part is NULL."""
    return F.concat(source, F.lit("/"), medium)


def is_paid_channel(channel: Column, pattern: str = PAID_CHANNEL_PATTERN) -> Column:
    """Whether the lower-cased channel contains a match of ``pattern`` (NULL stays NULL)."""
    return F.lower(channel).rlike(pattern)
