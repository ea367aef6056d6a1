"""Batch jobs, one function per report or table, taking the tables folder."""
