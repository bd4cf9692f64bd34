SELECT term, code, description
FROM unnest(['lung cancer', 'diabetes', 'd_abet', 'stubborn%gum', 'ÉRUPTIVE', 'breast cancer']) t (term)
JOIN condition_labels ON description ILIKE concat('%', term, '%')
