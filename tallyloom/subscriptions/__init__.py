"""Subscription analytics: conversion, churn, billing, growth and forecasts.

``subs`` is a change log: each row sets a customer's plan, effective until that customer's next row.
"""
