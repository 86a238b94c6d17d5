-- Memberships with their person and organization.
SELECT p.id, p.name, p.given_name, p.family_name, p.sort_name, p.gender, p.birth_date, p.death_date, p.image,
       p.contact_details, p.identifiers, p.images, p.links, p.other_names,
       m.organization_id, m.role, m.area_id, m.on_behalf_of_id, m.legislative_period_id, m.start_date, m.end_date,
       o.name AS org_name, o.classification, o.type, o.seats
FROM persons p
JOIN memberships m ON p.id = m.person_id
JOIN organizations o ON o.id = m.organization_id
