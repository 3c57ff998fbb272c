"""Chess game analytics on Spark: from landed archives to position statistics and a trained evaluator."""

__version__ = "0.1.0"
