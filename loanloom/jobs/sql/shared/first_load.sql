-- A first load stores all that it is offered.
FROM $offered
