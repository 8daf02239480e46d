"""Lazy DataFrame -> DataFrame steps that the jobs compose."""
