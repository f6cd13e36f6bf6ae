"""Composite scores for healthcare providers, computed and audited on Apache Spark."""

from caregrade.plans.gating import CandidateRejected, publish_gated
from caregrade.plans.publishing import publish, restore
from caregrade.plans.stages import ScoringPlan
from caregrade.session import build_session
from caregrade.sources.readers import SourceError, folder_locations, read_sources
from caregrade.sources.releases import Release, promote, read_release, revert
from caregrade.spec import ScoringSpec, SpecError
from caregrade.standard import STANDARD

__all__ = [
    "STANDARD",
    "CandidateRejected",
    "Release",
    "ScoringPlan",
    "ScoringSpec",
    "SourceError",
    "SpecError",
    "build_session",
    "folder_locations",
    "promote",
    "publish",
    "publish_gated",
    "read_release",
    "read_sources",
    "restore",
    "revert",
]
