"""Attendance, revenue and movement metrics for kitchen and office staff."""
