"""Runnable jobs: each reads a snapshot folder and composes the operators."""
