"""Column expressions: the per-row rules of capture, enrichment and display.

Everything here builds on built-in Spark functions, so the rules run inside
whole-stage code generation and equally in batch and streaming plans.
"""
