"""Investigations: a language model selects evidence step by step and then writes a verdict.

Tasks are processed together, one per row. Each row holds its own short sequence of steps.
"""
