"""Score, rank and forecast shared-vehicle demand by city on Apache Spark."""

from curbscore.config import DEFAULT_MODEL, Clock, DemandModel
from curbscore.session import build_session
from curbscore.sinks.model_files import load_model, save_model
from curbscore.sinks.outputs import Outputs

__all__ = [
    "DEFAULT_MODEL",
    "Clock",
    "DemandModel",
    "Outputs",
    "build_session",
    "load_model",
    "save_model",
]
