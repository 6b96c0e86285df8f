SELECT DISTINCT portfolio FROM members
