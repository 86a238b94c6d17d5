-- Organization ids named by memberships.
SELECT DISTINCT organization_id FROM memberships
