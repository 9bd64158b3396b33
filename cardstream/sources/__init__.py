"""Readers for the landed tables, topics and files the jobs start from."""
