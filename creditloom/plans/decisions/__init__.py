"""Loan application decisions and their reasons."""
