"""Extract, look up, flatten and describe CRM records with Spark."""

from objectframe.operators.flatten import Metadata, flatten, underscored
from objectframe.operators.lookup import lookup
from objectframe.plans.relationships import Relationship
from objectframe.session import get_session
from objectframe.store import ObjectStore

__all__ = [
    "Metadata",
    "ObjectStore",
    "Relationship",
    "flatten",
    "get_session",
    "lookup",
    "underscored",
]
