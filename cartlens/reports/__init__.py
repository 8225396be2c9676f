"""Reports on the session fact table, the suite that saves them, and readers for saved reports.

Unless a report says otherwise, metrics are computed exactly and then rounded to two decimal
places, rates are percentages, and null grouping keys form their own group.
"""
